"""Tests that streaming line deduplication over sorted ranges matches a brute-force reference."""

import random
from collections import defaultdict

import pytest

from labelyard.llm.line_dedup import apply_bitmaps, keep_bitmaps, unpack_bitmap
from tests.llm.corpora import corpus, lower_ascii, with_clashing_columns


def _brute_force(texts: list[str], min_chars: int, min_docs: int, pick) -> list[str]:
    def normalize(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def is_kept(doc_id: int, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_chars
            or len(doc_ids) < min_docs
            or pick(doc_ids) == doc_id
        )

    return [
        "\n".join(x for x in text.split("\n") if is_kept(n, x))
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(("min_docs", "pick"), [(2, min), (5, max), (40, min)])
def test_deduplicates_lines_across_ranges_and_batches(spark_in_pieces, min_docs, pick):
    rng = random.Random(min_docs)

    def make_line() -> str:
        body = rng.choice(
            ["hot line", "hot line", "éé", f"line {int(300 ** rng.random())}"]
        )
        return "".join(
            map(rng.choice, (["", " ", "\t"], [body, body.upper()], ["", "\r"]))
        )

    texts = [
        "\n".join(make_line() for _ in range(rng.randrange(6))) for _ in range(700)
    ]
    docs = corpus(spark_in_pieces, enumerate(texts))
    deduped = apply_bitmaps(
        docs, keep_bitmaps(docs, 3, min_docs, largest_id_keeps=pick is max)
    )
    assert [row.text for row in sorted(deduped.collect())] == _brute_force(
        texts, 3, min_docs, pick
    )


def test_bitmap_is_compact_for_very_long_text(spark):
    docs = corpus(spark, [(1, "shared"), (2, "x\n" * 100_000 + "shared\nx")])
    row = keep_bitmaps(docs, 3, 2).filter("doc_id = 2").first()
    assert (row.n_lines, row.n_dropped) == (100_002, 1) and len(row.keep_bitmap) < 100
    assert unpack_bitmap(row.keep_bitmap)[99_999:100_002].tolist() == [
        True,
        False,
        True,
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [(None, "both\nown"), *[(7, "both\ntwice\nboth")] * 2, (8, None), (9, "")]
    docs = with_clashing_columns(corpus(spark, rows))
    deduped = apply_bitmaps(docs, keep_bitmaps(docs, 3, 2)).orderBy("doc_id")
    assert deduped.select("text", "n_lines", "n_dropped", "lines").collect() == [
        ("own", 2, 1, "mine"),
        *[("both\ntwice\nboth", 3, 0, "mine")] * 2,
        (None, 1, 0, "mine"),
        ("", 1, 0, "mine"),
    ]
