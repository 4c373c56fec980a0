"""The operators of this subpackage applied to a folder of Parquet tables.

Each job is a function of ``(spark, data_dir)`` that returns a DataFrame with
one result for every row of the table it is about.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import centroids, decontaminate, lines, mixing, neighbours, passages, quality, simhash, subwords, toxicity, whitening
from ledgerlake.llm.texts import held_out, read_table


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"), "found")
    ids = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        "found.spans",
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents after the lines that ten or more of them share are gone."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = lines.drop_common_lines(docs, min_docs=10, min_chars=1, counts=("n_lines", "n_dropped"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; labels of the held-out fifth are never learnt from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_FROM).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, with its language's own threshold beside the common one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        toxicity.toxicity_score(model, docs, F.col("text")).alias("score"),
        toxicity.language_threshold(model, F.col("lang")).alias("language_threshold"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")).select(
        "doc_id", "held_out", "score", "predicted", "language_threshold"
    )


#: Which domain a source belongs to; sources not named here are of domain "web".
SOURCE_DOMAINS = {"src1": "reference", "src2": "reference", "src3": "books", "src4": "books"}
#: Weights of a node among its siblings, by path from the root.  Others weigh 1.
MIX_WEIGHTS = {("web",): 6.0, ("reference",): 2.0, ("books",): 2.0, ("web", "en"): 3.0, ("books", "en"): 2.0}


def mixture_levels() -> dict:
    """The tree of the training mix: domain, language, source."""
    pairs = [F.lit(x) for pair in SOURCE_DOMAINS.items() for x in pair]
    domain = F.coalesce(F.create_map(*pairs)[F.col("source")], F.lit("web"))
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training mix as large as the corpus, once for each epoch they are read in."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_to_weights(docs, mixture_levels(), MIX_WEIGHTS).drop("text")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that occur in more than one document, also with small changes."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def subword_round_trip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's subword ids and of the text that they decode to.

    ``model_path`` names a SentencePiece BPE model on the driver, by default the one in ``TOKENIZER_DIR``.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as fh:
        model = fh.read()
    docs = read_table(spark, data_dir, "documents")
    there_and_back = docs.select("doc_id", subwords.round_trip(model, F.col("text")).alias("trip"))
    return there_and_back.select(
        "doc_id",
        F.size("trip.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("trip.text", 256).alias("decoded_sha256"),
    )


def vector_clusters(spark: SparkSession, data_dir: str, k: int = 8, rounds: int = 10) -> DataFrame:
    """Every embedding's cluster and squared distance, in units of 1/1024, with the inertia of clusters."""
    whole = centroids.whole_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", dims=64, scale=1024)
    members, final = centroids.cluster_vectors(whole, centroids.hashed_start(whole, k, seed=3), rounds)
    inertia = {r.cluster: r.total for r in members.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(c, inertia.get(c, 0), sum(inertia.values()), ",".join(map(str, x))) for c, x in enumerate(final)]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, components string")
    return members.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2("components", 256).alias("centroid_sha256"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str, components: int = 4) -> DataFrame:
    """Every embedding on the leading principal components, each scaled to a variance of one."""
    whole = whitening.whole_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=256)
    fitted, identity_error = whitening.fit_whitening(whole, components)
    if fitted is None:
        columns = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], columns)
    explained = F.array(*[F.lit(float(e / fitted.trace)) for e in fitted.values])
    rows = whitening.whiten(whole, fitted).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        F.col("id").alias("vec_id"),
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(identity_error).alias("identity_error"),
    )
