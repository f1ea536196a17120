from fxlake import schemas
from fxlake.operators.reconcile import compare_days
from tests.support import NAN, assert_rows, march, table

X, Y = ("A", "B", 1.0), ("A", "C", 2.0)

# Each case covers one day: (primary rows, mirror rows, whether a mismatch is expected).
RECONCILIATION_CASES = [
    ([X, Y], [Y, X], False),
    ([("A", None, NAN), ("A", "B", 0.0)], [("A", None, -NAN), ("A", "B", -0.0)], False),
    ([X, X, X, Y], [X, Y, Y, Y], True),
    ([X, Y], [("A", "B", 2.0), ("A", "C", 1.0)], True),
    ([("A", None, 1.0)], [(None, "A", 1.0)], True),
    ([("A", None, 1.0)], [("A", "", 1.0)], True),
    ([("AB", "C", 1.0)], [("A", "BC", 1.0)], True),
    ([X], [("A", "B", 1.0000001)], True),
    ([(None, None, None)], [], True),
]


def test_checksums_distinguish_subtle_mismatches_from_matching_days(spark):
    cases_by_date = {march(i): case for i, case in enumerate(RECONCILIATION_CASES)}
    primary_df, mirror_df = (
        table(
            schemas.WAREHOUSE_SCHEMA,
            [(day, *row) for day in cases_by_date for row in cases_by_date[day][side]],
        )
        for side in (0, 1)
    )
    comparison_df = compare_days(primary_df, mirror_df).select("date", "differs")
    assert_rows(
        comparison_df,
        [(day, differs) for day, (_, _, differs) in cases_by_date.items()],
    )
