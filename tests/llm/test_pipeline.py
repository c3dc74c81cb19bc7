"""The whole corpus pipeline on a small corpus made up for the test."""

from __future__ import annotations

import os
import random

import tiktoken

import corpus_pipeline
from ledgerloom.llm.jobs import ranks_path
from ledgerloom.llm.tokens import SPLIT_PATTERN, read_ranks


def test_pipeline(spark, scratch_dir):
    pick = random.Random(6)

    def prose(n):
        return [" ".join("".join(pick.choices("abcdefgh", k=pick.randrange(2, 9))) for _ in range(n))]

    passage = prose(60)[0]
    texts = [prose(150)[0] for _ in range(300)]
    texts[10] = texts[3]
    texts[11] = texts[3] + " more"
    texts[20] += " " + passage
    texts[21] += " " + passage
    texts[30:33] = [None, "", "too short"]
    rows = [(k, t, "en", "web", None if t is None else len(t)) for k, t in enumerate(texts)]
    folder = os.path.join(scratch_dir, "corpus")
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(f"{folder}/documents.parquet"))
    spark.createDataFrame([(k, 1, 0) for k in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN.removeprefix("(?U)"), mergeable_ranks=dict(read_ranks(ranks_path())),
                                special_tokens={})
    left = {k: library.decode(list(r.tokens)) for k, r in found.items()}
    assert not left.keys() & {10, 11, 30, 31, 32}
    # The source is taken once or twice, so nothing else is missing.
    assert len(left) == 295
    assert left[20] == texts[20]
    assert passage not in left[21]
    assert left[21].startswith(texts[21][:300])
    assert all(left[k] == texts[k] for k in range(40, 300))
