"""Common lines over several deliveries against counting them all at once.  All texts are made up for the tests."""

import hashlib
import random
import string
from collections import Counter

import pytest

from ledgerlake.llm import jobs, lines

DOCS = "doc_id bigint, text string"


def key(line: str) -> str:
    return line.strip(" \t\n\x0b\x0c\r").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def cleaned(texts: dict[int, str | None], min_docs: int) -> dict[int, tuple[int, int, str]]:
    """Lines before dropping, lines dropped and the text that stays, by document."""
    split = {i: (t or "").split("\n") for i, t in texts.items()}
    held = Counter(k for own in split.values() for k in {key(line) for line in own})
    kept = {i: [line for line in own if not key(line) or held[key(line)] < min_docs] for i, own in split.items()}
    return {i: (len(split[i]), len(split[i]) - len(kept[i]), "\n".join(kept[i])) for i in texts}


def made_texts(n: int) -> dict[int, str | None]:
    """Some lines in nearly all documents, some in about ten, odd spaces and letters, null and empty texts."""
    rng = random.Random(n)
    pool = ["All rights reserved", " all RIGHTS reserved\t", "", "  ", "É", "é", "x\r"] + [f"line {i}" for i in range(n // 2)]
    texts = {i: "\n".join(rng.choices(pool, k=rng.randint(1, 9))) for i in range(n)}
    return texts | {n: None, n + 1: "", n + 2: "All rights reserved", n + 3: "long line " * 50_000 + "\nx"}


def test_registered_digests_equal_counting_all_lines(spark, workdir):
    texts = made_texts(120)
    spark.createDataFrame(list(texts.items()), DOCS).write.parquet(f"{workdir}/documents.parquet")
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in jobs.common_line_removal(spark, workdir).collect()}
    expected = {i: (n, gone, hashlib.sha256(t.encode()).hexdigest()) for i, (n, gone, t) in cleaned(texts, 10).items()}
    assert found == expected and any(gone for _, gone, _ in found.values())


def test_deliveries_leave_settled_lines_out(spark):
    runs = lines.LineRuns(spark, fanout=3, min_docs=4)
    texts, counted = {}, []
    for delivery in range(4):
        new = {delivery * 10 + i: f"settled\nslow {i // 2}\nonce {delivery} {i}" for i in range(5)}
        texts |= new
        runs.add(lines.line_hashes(spark.createDataFrame(list(new.items()), DOCS), "doc_id", "text", 1))
        counted.append(runs._rows(runs.levels[0][-1:]).count() if runs.levels[0] else None)
    # The first run holds all nine lines, the second and fourth all but the settled one and, after the merge, two slow ones.
    assert counted == [9, 8, None, 6]
    held = Counter(line for t in texts.values() for line in t.split("\n"))
    assert runs.common().count() == sum(n >= 4 for n in held.values())
    with pytest.raises(ValueError):
        runs.common(5)
