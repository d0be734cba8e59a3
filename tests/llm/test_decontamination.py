"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from caderneta.llm.decontamination import drop_contaminated, find_contamination
from caderneta.operators.execution import create_local_table
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import force_plan_size, collect_sorted_rows

QUESTION_TEMPLATE = "{} runs {} every morning while {} only walks {}. How much farther than {} has {} gone when {} stops?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Alice", "5 km", "Bob", "2 km", "Bob", "Alice", "Bob"
)
NUMERIC_TEXT = " ".join(str(n * n) for n in range(3, 20))
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, prose(50, 40)),
    (3, "name the largest moon of it"),
    (4, NUMERIC_TEXT),
    (5, "of it"),
]
BENCHMARK_ITEMS += [(6, None), (7, ""), (None, prose(51, 20))]

# Maps each text to its leaked item ids and whether it is reparameterised (same template, different values).
CONTAMINATED_CASES = {
    f"{prose(1)} {BENCHMARK_ITEM} {prose(2)}": ([1], False),
    QUESTION_TEMPLATE.format(
        "Priya", "12.5 miles", "Émile", "three miles", "Émile", "Priya", "Émile"
    ): ([1], True),
    BENCHMARK_ITEM.upper().replace(" ", " |\n"): ([1], False),
    BENCHMARK_ITEM.lower().replace("5 km", "800m").replace("2 km", "90m"): ([1], True),
    f"{prose(3, 20_000)} {prose(50, 14)}": ([2], False),
    f"{prose(50, 9)} by the way {' '.join(prose(50, 18).split()[9:])}": ([2], False),
    f"now name the largest moon of it: {NUMERIC_TEXT}": ([3, 4], False),
    prose(51, 20): ([], False),
}
CLEAN_TEXTS = [
    QUESTION_TEMPLATE.format(
        "Priya", "12 miles", "Omar", "3 hours", "Kim", "Lena", "Priya"
    ),
    f"{prose(4)} {prose(50, 9)} {prose(5)}",
    " ".join(map(str, range(100, 140))),
    " ".join(reversed(BENCHMARK_ITEM.split())),
    "name the largest",
    "moon of it",
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_clashing_columns(
        create_local_table(spark, items, "item_id bigint, text string")
    )


def test_flags_only_copies_and_consistently_reparameterised_variants(spark):
    rows = make_edge_case_rows(*CONTAMINATED_CASES, *CLEAN_TEXTS) + [
        (None, BENCHMARK_ITEM),
        (9000, BENCHMARK_ITEM),
        (9000, BENCHMARK_ITEM),
    ]
    leaks_by_text = CONTAMINATED_CASES | {BENCHMARK_ITEM: ([1], False)}
    result_df = find_contamination(documents(spark, rows), make_benchmark_df(spark))
    expected = [
        (doc_id, text in leaks_by_text, *leaks_by_text.get(text, ([], False)))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "contaminated", "item_ids", "reparameterised"
    ) == sort_rows(expected)


def test_drop_contaminated_keeps_all_clean_rows_without_broadcast(spark):
    rows = make_edge_case_rows(*CONTAMINATED_CASES, *CLEAN_TEXTS)
    docs = documents(spark, rows + [(None, BENCHMARK_ITEM), (9000, BENCHMARK_ITEM)])
    with force_plan_size("large"):
        clean_df = drop_contaminated(docs, make_benchmark_df(spark))
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        rows[len(CONTAMINATED_CASES) :]
    )


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        documents(spark, [(1, BENCHMARK_ITEM)]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(result_df) == [(1, False, [], 0, 0.0, False)]
