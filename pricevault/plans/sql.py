"""Shared pieces of the DuckDB statements that state what the plans return.

They are written independently of the Spark plans: versions are counted
with a self-join instead of ranked, latest rows are found by ordering instead
of aggregating structs.
"""

from __future__ import annotations

from pricevault.schema import MEASURES

MEASURE_LIST = ", ".join(MEASURES)
MEASURES_ASC = ", ".join(f"{m} ASC NULLS FIRST" for m in MEASURES)
KEY_SQL = "symbol || '@' || strftime(trade_date, '%Y-%m-%d')"


def silver_sql(delivery_filter: str = "TRUE") -> str:
    """Every quote row of the counted deliveries with key and version."""
    return f"""
WITH rows AS (
  SELECT q.*, f.modified_at FROM bronze_quotes q JOIN bronze_files f USING (file_id) WHERE {delivery_filter}
), kd AS (
  SELECT DISTINCT symbol, trade_date, file_id, modified_at FROM rows
), v AS (
  SELECT a.symbol, a.trade_date, a.file_id, count(*) AS version
  FROM kd a JOIN kd b ON a.symbol = b.symbol AND a.trade_date = b.trade_date
   AND (b.modified_at < a.modified_at OR (b.modified_at = a.modified_at AND b.file_id <= a.file_id))
  GROUP BY a.symbol, a.trade_date, a.file_id
)
SELECT r.file_id, r.symbol, r.trade_date, {", ".join("r." + m for m in MEASURES)},
       r.symbol || '@' || strftime(r.trade_date, '%Y-%m-%d') AS key, CAST(v.version AS INTEGER) AS version
FROM rows r JOIN v ON r.symbol = v.symbol AND r.trade_date = v.trade_date AND r.file_id = v.file_id
"""


SILVER_SQL = silver_sql()


def gold_sql(delivery_filter: str = "TRUE") -> str:
    """One row per key of the counted deliveries: latest delivery's first value row."""
    return f"""
WITH rows AS (
  SELECT q.*, f.modified_at FROM bronze_quotes q JOIN bronze_files f USING (file_id) WHERE {delivery_filter}
), counts AS (
  SELECT symbol, trade_date, count(DISTINCT file_id) AS deliveries FROM rows GROUP BY symbol, trade_date
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
      ORDER BY modified_at DESC, file_id DESC, {MEASURES_ASC}) AS rn
  FROM rows
)
SELECT r.symbol, r.trade_date, CAST(c.deliveries AS INTEGER) AS version, {", ".join("r." + m for m in MEASURES)},
       r.symbol || '@' || strftime(r.trade_date, '%Y-%m-%d') AS key
FROM ranked r JOIN counts c ON r.symbol = c.symbol AND r.trade_date = c.trade_date
WHERE r.rn = 1
"""


GOLD_SQL = gold_sql()
