"""DuckDB common table expressions (CTEs) and helpers shared by the SQL queries."""


def as_float(expr: str) -> str:
    """Return SQL that casts ``expr`` to a 32-bit float, overflowing to signed infinity."""
    return f"coalesce(TRY_CAST({expr} AS FLOAT), sign({expr}) * 'inf'::FLOAT)"


def trim_to_null(expr: str) -> str:
    """Return SQL that trims ASCII whitespace from ``expr`` and converts empty strings to null."""
    return f"nullif(trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '')"


def build_entries_cte(snapshots_table: str) -> str:
    """Build the ``entries`` CTE: one row per snapshot and currency, with its last value as text."""
    return f"""
entries AS (
    SELECT s.run_date, s.source, s.request_id, s.date, s.base,
           e.key AS currency, e.value ->> '$' AS rate
    FROM {snapshots_table} s, json_each(s.rates) e
    WHERE s.usable
    QUALIFY row_number() OVER (PARTITION BY s.request_id, e.key ORDER BY e.id DESC) = 1)"""


def build_batch_cte(quotes_table: str) -> str:
    """Build the ``batch`` CTE: each date's rows from the latest run with no null quote dates."""
    return f"""
batch AS (
    SELECT date::DATE AS date, base, currency, {as_float("rate")} AS rate, run_date
    FROM {quotes_table} q
    WHERE run_date NOT IN (SELECT run_date FROM {quotes_table} WHERE date IS NULL)
    QUALIFY run_date = max(run_date) OVER (PARTITION BY q.date::DATE))"""


def loaded(table: str) -> str:
    """Return SQL for the rows of ``table`` after overwriting the dates present in ``batch``."""
    return f"""
    SELECT date, base, currency, rate FROM {table} ANTI JOIN batch USING (date)
    UNION ALL
    SELECT date, base, currency, rate FROM batch"""


BOTH_TARGETS_SQL = f"""
SELECT 'primary' AS target, * FROM ({loaded("stored_rates")})
UNION ALL
SELECT 'mirror', * FROM ({loaded("mirror_rates")})"""

# Quote JSON numbers before parsing, because DuckDB would otherwise reformat them.
RESPONSES_CTE = r"""
documents AS (
    SELECT *, CASE WHEN json_valid(body)
                   THEN regexp_replace(body, '([^\\]":\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g')
              END AS document
    FROM feed_responses),
responses AS (
    SELECT *, document ->> '$.date' AS date, document ->> '$.base' AS base,
           json_extract(document, '$.rates') AS rates,
           status < 400 AND list_contains(json_keys(document), 'rates') IS TRUE AS accepted,
           coalesce(len(json_keys(document, '$.rates')) > 0, false) AS usable
    FROM documents)"""

LATEST_ARRIVAL_PREDICATE = (
    "row_number() OVER ("
    "PARTITION BY run_date, source ORDER BY fetched_at DESC, request_id DESC) = 1"
)

PAYLOADS_CTE = f"""{RESPONSES_CTE},
payloads AS (SELECT * FROM responses WHERE accepted QUALIFY {LATEST_ARRIVAL_PREDICATE})"""

LAST_USABLE_CTE = f"""{RESPONSES_CTE},
last_usable AS (SELECT * FROM responses WHERE accepted AND usable QUALIFY {LATEST_ARRIVAL_PREDICATE})"""

VALIDATED_CTE = f"""{build_entries_cte("payloads")},
validated AS (
    SELECT run_date, TRY_CAST(date AS TIMESTAMPTZ) AS date, {trim_to_null("base")} AS base,
           {trim_to_null("currency")} AS currency, TRY_CAST(rate AS DOUBLE) AS rate
    FROM (SELECT DISTINCT run_date, date, base, currency, rate FROM entries) e
    WHERE TRY_CAST(e.rate AS DOUBLE) > 0)"""

VALID_QUOTES_CTE = """
valid AS (
    SELECT * FROM (
        SELECT run_date, source, received_at, TRY_CAST(date AS TIMESTAMPTZ) AS quoted_at,
               base, currency, TRY_CAST(rate AS DOUBLE) AS rate
        FROM raw_quotes)
    WHERE base IS NOT NULL AND currency IS NOT NULL AND quoted_at IS NOT NULL
      AND isfinite(rate) AND rate > 0)"""

DAILY_RATES_CTE = """
daily AS (
    SELECT date, base, currency, max(rate)::DOUBLE AS rate
    FROM stored_rates
    WHERE date IS NOT NULL AND base IS NOT NULL AND currency IS NOT NULL
      AND isfinite(rate) AND rate > 0
    GROUP BY ALL)"""

RETURNS_CTE = f"""{DAILY_RATES_CTE},
returns AS (
    SELECT *, lag(date) OVER history AS previous_date, lag(rate) OVER history AS previous_rate,
           ln(rate / lag(rate) OVER history) AS log_return
    FROM daily
    WINDOW history AS (PARTITION BY base, currency ORDER BY date))"""

CSV_LINES_CTE = r"""
lines AS (
    SELECT run_date, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line FROM rate_files),
fields AS (
    SELECT *, [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS field
    FROM lines WHERE line <> ''),
csv_lines AS (
    SELECT run_date,
           CASE WHEN sound THEN TRY_CAST(field[1] AS TIMESTAMPTZ) END AS date,
           CASE WHEN sound THEN field[2] END AS base,
           CASE WHEN sound THEN field[3] END AS currency,
           CASE WHEN sound THEN TRY_CAST(field[4] AS DOUBLE) END AS rate,
           CASE WHEN NOT sound THEN line END AS bad_line
    FROM (SELECT *, len(field) = 4
                AND (field[1] IS NULL OR TRY_CAST(field[1] AS TIMESTAMPTZ) IS NOT NULL)
                AND (field[4] IS NULL OR TRY_CAST(field[4] AS DOUBLE) IS NOT NULL) AS sound
          FROM fields))"""

CONVERTED_PAYMENTS_CTE = f"""{DAILY_RATES_CTE},
converted AS (
    SELECT p.*,
           CASE WHEN p.currency <> p.base THEN d.date END AS rate_date,
           CASE WHEN p.currency = p.base THEN 1 ELSE d.rate END AS rate
    FROM (SELECT DISTINCT * FROM payments) p
    ASOF LEFT JOIN daily d
      ON d.base = p.base AND d.currency = p.currency AND p.booked_at::DATE >= d.date)"""
