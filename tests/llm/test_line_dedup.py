"""Test line deduplication against a brute-force reference implementation."""

from collections import Counter

from airshed.llm.line_dedup import drop_common_lines
from airshed.llm.text import WHITESPACE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    to_multiset,
    documents,
    generate_prose,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force_line_dedup(
    rows: list[tuple], min_documents: int = 10, min_length: int = 1
) -> Counter:
    def split_keyed_lines(text):
        return [
            (ascii_lower(line.strip(WHITESPACE)), line)
            for line in (text or "").split("\n")
        ]

    doc_frequency = Counter(
        key for _, text in set(rows) for key in dict(split_keyed_lines(text))
    )
    result = Counter()
    for doc_id, text in rows:
        lines = split_keyed_lines(text)
        retained_lines = [
            line
            for key, line in lines
            if len(key) < min_length or doc_frequency[key] < min_documents
        ]
        result[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


def test_matches_brute_force_on_edge_cases(spark, either_layout):
    rows = [(i, f"Home\n{generate_prose(i, 30)}\n\n \tHOME\r\nÉté") for i in range(150)]
    rows += [(200 + i, "in nine\nin nine\nin ten\nété") for i in range(9)] + [
        (None, "In Ten")
    ]
    rows += [(300, "repeated row")] * 12 + [
        (301, "home\nfirst"),
        (301, "second\nhome"),
        (None, "home"),
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 400),
        (500, "\n".join(f"home\nline {i}" for i in range(30_000))),
    ]
    result = drop_common_lines(with_conflicting_columns(documents(spark, rows)))
    assert to_multiset(result, *RESULT_COLUMNS) == brute_force_line_dedup(rows)
    assert dict(result.dtypes)["dropped"] == "map<string,int>"


def test_thresholds_are_inclusive_and_blank_lines_are_preserved(spark):
    docs = documents(spark, [(1, "ab\n\né\nown"), (2, " AB \n\né"), (3, "ab")])
    result = drop_common_lines(docs, min_documents=2, min_length=2)
    assert sorted(to_multiset(result, *RESULT_COLUMNS)) == [
        (1, "\né\nown", 4, 1),
        (2, "\né", 3, 1),
        (3, "", 1, 1),
    ]
