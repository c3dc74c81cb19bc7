"""Web archives, HTML rendering and vector groups on small rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import time

import numpy as np
import pytest

from ledgerloom.llm import vector_dups
from ledgerloom.llm.html_text import extract_text, visible_text
from ledgerloom.llm.vector_dups import near_duplicate_vectors
from ledgerloom.llm.warc import read_records, write_archives


def test_archives_give_all_payloads_back(spark, scratch_dir):
    long = "<p>é" * 60
    rows = [(5, "http://a/", long), (2, "http://b/ c\n", long), (9, None, long), (1, "u", "short"), (3, "u", "short"),
            (4, "u", None), (6, "u", "\r\n\r\nContent-Length: 3\r\n"), (6, "u", "\r\n\r\nContent-Length: 3\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = write_archives(pages, f"file://{scratch_dir}/archives")
    found = read_records(index, f"file://{scratch_dir}/archives").collect()
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest) for r in found) == sorted(
        (k, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest()) for k, _, h in rows)
    assert {r.page_id: r.refers_to for r in found if r.record_type == "revisit"} == {5: 2, 9: 2}
    chosen = read_records(index.filter("page_id = 1"), f"file://{scratch_dir}/archives").collect()
    assert [bytes(r.payload) for r in chosen] == [b"short"]


def test_page_layout():
    page = """<!DOCTYPE html><html><head><title>no</title><script>var t="</p>"</script></head><body>
        <h1>Top</h1><p>one <b>two</b>
        three<p>four<br>five<div style="display:none">no</div><ul><li>a<li>b<ol start=3><li>c</ol></ul>
        <table><tr><th>Name<th>N<tr><td>long name<td>5</table>end &amp; <span hidden>no</span>"""
    assert visible_text(page) == "\n".join([
        "Top", "", "one two three", "", "four", "five", "", "- a", "- b", "  3. c", "",
        "Name       N", "long name  5", "", "end &"])


def test_left_out_and_self_closed_tags():
    assert visible_text("<head><title>x</title><p>text") == "text"
    assert visible_text("<html><head>\n<meta charset=utf-8><title>x</title>\ntext <b>bold</b>") == "text bold"
    assert visible_text("<div>a <svg/>b <math/>c <svg><path/><g/><text>no</text></svg>d</div>") == "a b c d"


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<div>" * 5000 + "deep"), (4, "</p></table>text<td>cell")]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert found[1] == found[2] == ""
    assert found[3] == "deep"
    assert "text" in found[4]


def test_vector_groups(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(40, 16))
    rows = []
    for k in range(400):
        vector = centres[k % 40 if k % 3 else 0] + random.normal(size=16) * (0.03 if k % 2 else 0.2)
        rows.append((k, vector.tolist(), k % 2))
    rows += [(500, None, 1), (501, [0.0] * 16, 1), (502, [math.nan] * 16, 1), (503, rows[0][1], None), (504, rows[0][1], 0), (505, [], 0)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = {k: (np.array(v), label) for k, v, label in rows if label is not None and v and np.isfinite(v).all() and any(v)}
    group, links = {k: k for k, _, _ in rows}, dict.fromkeys((k for k, _, _ in rows), 0)
    for a, (x, of_a) in usable.items():
        for b, (y, of_b) in usable.items():
            if a < b and of_a == of_b and x @ y >= 0.98 * np.linalg.norm(x) * np.linalg.norm(y):
                links[a], links[b] = links[a] + 1, links[b] + 1
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    assert found == {k: (links[k], group[k], group[k] == k) for k in group}


def test_bunches_of_nearer_vectors_are_one_group(spark):
    random = np.random.default_rng(2)
    middle = np.zeros((2, 64))
    middle[:, 0], middle[1, 1] = 1, 0.175
    x = np.repeat(middle, 20, axis=0) + random.normal(size=(40, 64)) * 0.003
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert (x @ x.T).min() >= 0.98 and (x[:20] @ x[:20].T).min() > (x[:20] @ x[20:].T).max()
    found = near_duplicate_vectors(spark.createDataFrame(
        [(k, v.tolist(), 1) for k, v in enumerate(x)], "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(39, 0)}


def test_few_links_among_many_vectors_are_measured(spark, monkeypatch):
    random = np.random.default_rng(3)
    x = random.normal(size=(1500, 32))
    x[1490:] = x[:10] + random.normal(size=(10, 32)) * 0.01
    vectors = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = sorted((r.vec_id, r.n_links, r.component_id) for r in near_duplicate_vectors(vectors).collect())
    assert found == [(k, int(k < 10 or k >= 1490), k - 1490 if k >= 1490 else k) for k in range(1500)]
    # Without their neighbours in the random orders, the changed copies are missed, and the job says so.
    with monkeypatch.context() as patch:
        patch.setattr(vector_dups, "BLOCK", 2)
        patch.setattr(vector_dups, "ORDERS", 1)
        patch.setattr(vector_dups, "MAX_ROUNDS", 1)
        with pytest.raises(RuntimeError, match="of the links were found in 1 rounds"):
            near_duplicate_vectors(vectors)
    monkeypatch.setattr(vector_dups, "MAX_ROUNDS", 2)
    with pytest.raises(RuntimeError, match="only .*% of the links"):
        near_duplicate_vectors(vectors, min_recall=1.01)


@pytest.mark.parametrize("page", [
    "<table><tr><td>" + "x" * 60_000 + "<td>y" + "<tr><td>a<td>b" * 2000 + "</table>",
    "<ul><li>a" * 3000,
    "<table><tr>" + "<td>a" * 2000 + "<td>" + "b<br>" * 2000,
    "<p>a" + "<b>c" * 4000 + "</i>" * 20_000,
    "<i><table><tr><td>" + "<b>c" * 4000 + "</i>" * 20_000,
])
def test_text_and_time_grow_with_the_page(page):
    start = time.process_time()
    text = visible_text(page)
    assert time.process_time() - start < 2
    assert len(text) < 20 * len(page)
