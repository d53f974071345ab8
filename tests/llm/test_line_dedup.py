"""Test patience diff alignment and deduplication of the aligned blocks."""

from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from gradecast.llm.line_dedup import remove_common_blocks
from gradecast.llm.patience import align_with_moves, align_patience
from tests.llm.corpora import frame, make_prose

A, B, C, D, E, F, G = (make_prose(10, seed) for seed in range(700, 707))


def longest_common_subsequence(a: list, b: list) -> int:
    table = defaultdict(int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i, j] = (
                table[i - 1, j - 1] + 1
                if x == y
                else max(table[i - 1, j], table[i, j - 1])
            )
    return table[len(a) - 1, len(b) - 1]


@given(st.lists(st.integers(0, 5)), st.lists(st.integers(0, 5)))
def test_alignment_matches_equal_lines_in_order(a, b):
    matches = align_patience(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    assert all(
        i < k and j < m for (i, j), (k, m) in zip(matches, matches[1:], strict=False)
    )
    assert bool(matches) == bool(set(a) & set(b))


@given(
    st.lists(st.integers(0, 20), unique=True), st.lists(st.integers(0, 20), unique=True)
)
def test_alignment_of_unique_lines_has_lcs_length(a, b):
    assert len(align_patience(a, b)) == longest_common_subsequence(a, b)


def test_alignment_prefers_unique_anchor_over_repeated_lines():
    assert align_patience("x}}}u", "u}}}y") == [(4, 0)]


def test_align_with_moves_scales_to_long_reversed_input():
    lines = range(50_000)
    assert align_with_moves(lines, lines[::-1], lines) == list(
        zip(lines, lines[::-1], strict=True)
    )


def run_line_dedup(spark, *documents: list[str], **options) -> list[list[str]]:
    docs_df = frame(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(documents)]
    )
    return [
        row.text.split("\n")
        for row in remove_common_blocks(docs_df, **options).orderBy("doc_id").collect()
    ]


def test_removes_common_blocks_from_later_documents(spark):
    first = [A, "", "Yes.", B, C]
    second = [D, E, "No."]
    cases = [
        ([F, f"  {A}\r", "", "Yes.", B, G], [F, G]),
        ([B, C, "own", D, E], ["own"]),
        (["mine", "No.", "Yes.", "too"], ["mine", "No.", "Yes.", "too"]),
        ([C, "moved", A, "", "Yes.", B], ["moved"]),
        ([E, "twice", E], ["twice"]),
        (first, [""]),
    ]
    actual = run_line_dedup(spark, first, second, *(before for before, _ in cases))
    assert actual == [first, second, *(after for _, after in cases)]


def test_deduplicates_frequent_lines_and_large_duplicate_groups_without_rare_lines(
    spark,
):
    pages = [
        ["Menu", "Sign in", "Sign up now", f"page {n}", "Top", f"more {n}", A]
        for n in range(10)
    ]
    actual = run_line_dedup(spark, *pages, *[[B, "Ok", C]] * 10, max_rare_count=3)
    assert actual == [
        pages[0],
        *([page[3], page[5]] for page in pages[1:]),
        [B, "Ok", C],
        *[[""]] * 9,
    ]


def test_removes_frequent_short_lines_and_preserves_blank_lines(spark):
    pages = [
        [f"a{n}", "Share", f"b{n}", "", f"c{n}", *["Yes."] * (n < 50)]
        for n in range(51)
    ]
    assert run_line_dedup(spark, *pages) == [
        pages[0],
        *([page[0], *page[2:]] for page in pages[1:]),
    ]


def test_aligns_long_documents_across_sections_and_against_many_documents(spark):
    short_lines = [str(number) for number in range(1000)]
    single_line_docs = [[make_prose(8, seed)] for seed in range(2000)]
    combined_doc = [line for [line] in single_line_docs]
    actual = run_line_dedup(
        spark,
        short_lines,
        ["own", *short_lines[70:]],
        *single_line_docs[:1000],
        combined_doc,
        *single_line_docs[1000:],
    )
    assert actual == [
        short_lines,
        ["own"],
        *single_line_docs[:1000],
        combined_doc[1000:],
        *[[""]] * 1000,
    ]


def test_removes_all_long_duplicate_lines_and_preserves_non_duplicates(spark, rows):
    actual = remove_common_blocks(
        frame(spark, rows).selectExpr("*", "text AS original")
    ).collect()
    assert Counter((row.doc_id, row.original) for row in actual) == Counter(rows)
    assert len(set(actual)) == len(set(rows))
    first_doc_id_by_line = {}
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        for line in text.split("\n"):
            first_doc_id_by_line.setdefault(line.strip(" \t\r"), doc_id)

    for row in actual:
        if row.doc_id is None or row.original is None:
            assert (row.text, row.n_lines_removed) == (row.original, 0)
            continue
        before = row.original.split("\n")
        after = row.text.split("\n")[: len(before) - row.n_lines_removed]
        duplicates = {
            line
            for line in before
            if first_doc_id_by_line[line.strip(" \t\r")] < row.doc_id
        }
        assert [line for line in after if line not in duplicates] == [
            line for line in before if line not in duplicates
        ]
        assert all(len(line.strip()) < 20 for line in duplicates.intersection(after))
    assert sum(row.n_lines_removed for row in actual) > 200
