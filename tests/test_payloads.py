import json
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxlake.operators import payloads
from tests.support import assert_rows, table

# Synthetic response bodies, some intentionally malformed, mapped to (outcome, entry count).
RESPONSE_BODY_CASES = {
    '{"rates":{"EUR":"1.075"},"note":"x"}': ("saved", 1),
    ' {"rates":{"EUR":null}}\n': ("saved", 1),
    '{"rates":{"EUR":"1","eur":"2","A.B":"3"}}': ("saved", 3),
    '{"rates":{"EUR":"1","EUR":"2"}}': ("saved", 1),
    '{"r\\u0061tes":{"EUR":"1"}}': ("saved", 1),
    '{"rates":{"EUR":1},"rates":"x"}': ("saved", 0),
    '{"rates":{"EUR":1},"r\\u0061tes":7}': ("saved", 0),
    '{"rates":"x","rates":{"EUR":1}}': ("saved", 1),
    '{"rates":{}}': ("saved", 0),
    '{"rates":null}': ("saved", 0),
    '{"rates":[1]}': ("saved", 0),
    '{"rates":"x"}': ("saved", 0),
    '{"error":"no \\"rates\\" today"}': ("no_rates", 0),
    '[{"rates":{"EUR":"1"}}]': ("no_rates", 0),
    "7": ("no_rates", 0),
    '{"rates":': ("bad_json", 0),
    '{"rates":{"EUR":NaN}}': ("bad_json", 0),
    '{"rates":{"EUR":01}}': ("bad_json", 0),
    '{"rates":{"EUR":"1",}}': ("bad_json", 0),
    '{"rates":{"EUR":"1"}}}': ("bad_json", 0),
    '{"rates":{"EUR":"1"}},0]': ("bad_json", 0),
    '{"rates":{"EUR":"1"}}\n{"rates":{}}': ("bad_json", 0),
    "{'rates':{'EUR':'1'}}": ("bad_json", 0),
    "": ("bad_json", 0),
    None: ("bad_json", 0),
}


def entries(body):
    snapshots_df = payloads.parse_payloads(table("body string", [(body,)]))
    return payloads.explode_rates(snapshots_df).select("currency", "rate")


def test_outcomes_and_entry_counts_for_edge_case_bodies(spark):
    responses_df = table(
        "text string, body string, status int",
        [(b, b, 200) for b in RESPONSE_BODY_CASES],
    )
    snapshots_df = payloads.parse_responses(
        responses_df.withColumn("outcome", payloads.classify_fetch_outcome())
    )
    entry_count = F.when(payloads.is_usable_snapshot(), F.size("rates")).otherwise(0)
    assert_rows(
        snapshots_df.select("text", "outcome", entry_count),
        [(b, *RESPONSE_BODY_CASES[b]) for b in RESPONSE_BODY_CASES],
    )


def test_outcomes_for_mutated_bodies_match_stdlib_json(spark):
    valid_body = '{"base": "A\\"1", "rates": {"A": 1.50, "B": -2e+3, "C": null}, "tiers": [1, 2]}'
    edits = product(range(len(valid_body)), ["", *'{}[]",:\\0.e-\n/'], [0, 1])
    # Intentionally corrupt the body by inserting, deleting or replacing one character.
    bodies = {
        valid_body[:offset] + replacement + valid_body[offset + num_deleted :]
        for offset, replacement, num_deleted in edits
    }

    def get_expected_outcome(body):
        try:
            return "saved" if "rates" in json.loads(body) else "no_rates"
        except ValueError:
            return "bad_json"

    responses_df = table("body string, status int", [(body, 200) for body in bodies])
    outcomes_df = responses_df.select("body", payloads.classify_fetch_outcome())
    assert_rows(outcomes_df, [(body, get_expected_outcome(body)) for body in bodies])


def test_numeric_literals_preserve_original_formatting(spark):
    body = '{"n": "a \\" 1.50", "rates": {"A1": 2.50, "B": 1e-05, "C": -0, "D": 1E400, "E": "7"}}'
    expected = {"A1": "2.50", "B": "1e-05", "C": "-0", "D": "1E400", "E": "7"}
    assert_rows(entries(body), expected.items())


def test_nested_values_are_returned_as_json_strings(spark):
    expected = {
        "A": "[1,2.50]",
        "B": '{"v":1.5,"\'w":"2","\\"":[true,null]}',
        "C": "1e-05",
    }
    entries_json = ", ".join(f'"{key}": {value}' for key, value in expected.items())
    body = f'{{"rates": {{{entries_json}, "D": "[\\"1\\"]", "E": null}}}}'
    assert_rows(entries(body), [*expected.items(), ("D", '["1"]'), ("E", None)])


def test_distinguishes_empty_rates_from_null(spark):
    bodies = [
        f'{{"rates": {rates_json}{extra_field}}}'
        for extra_field in ("", ', "x": []')
        for rates_json in ("{}", "null")
    ]
    snapshots_df = payloads.parse_payloads(
        table("body string", [(body,) for body in bodies])
    )
    assert [row.rates for row in snapshots_df.collect()] == [{}, None, {}, None]


def test_parses_all_entries_of_wide_snapshot(spark):
    rates = {f"T{i}": str(i) if i else 1.5 for i in reversed(range(50_000))}
    assert entries(
        json.dumps({"rates": rates})[:-2] + ', "T7": "again"}}'
    ).count() == len(rates)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.text('aA1"\\é\n', max_size=2), st.none() | st.text('1-"\\: '))
    )
)
def test_entries_match_stdlib_json(spark, pairs):
    entries_json = ", ".join(
        f"{json.dumps(key)}: {json.dumps(value)}" for key, value in pairs
    )
    body = f'{{"rates": {{{entries_json}}}}}'
    assert_rows(entries(body), json.loads(body)["rates"].items())


def test_explode_rates_unpivots_struct_fields_of_any_name_and_type(spark):
    wide_df = table("rates struct<`A.B`: double, JPY: int>", [((1.5, None),), (None,)])
    assert_rows(payloads.explode_rates(wide_df), [("A.B", "1.5"), ("JPY", None)])
