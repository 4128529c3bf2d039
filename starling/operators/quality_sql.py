"""DuckDB SQL stating the results of the data-quality report."""

from starling.functions.sql_text import answer_reason_sql
from starling.operators.ingest_sql import KEY_COLLISIONS_SQL, PRODUCT_CONFLICTS_SQL, REVIEW_QUARANTINE_SQL

DATA_QUALITY_REPORT_SQL = (
    f"SELECT 'review_quarantine' AS \"check\", reason, CAST(count(*) AS BIGINT) AS n_rows "
    f"FROM ({REVIEW_QUARANTINE_SQL}) GROUP BY reason "
    f"UNION ALL SELECT 'key_collisions', role, CAST(count(*) AS BIGINT) FROM ({KEY_COLLISIONS_SQL}) GROUP BY role "
    f"UNION ALL SELECT 'product_conflicts', 'variants', CAST(count(*) AS BIGINT) FROM ({PRODUCT_CONFLICTS_SQL}) "
    "HAVING count(*) > 0 "
    f"UNION ALL SELECT 'validate_ratings', reason, CAST(count(*) AS BIGINT) FROM ("
    f"SELECT answer_id, {answer_reason_sql('any_value(answer)')} AS reason FROM answers GROUP BY answer_id) "
    "WHERE reason IS NOT NULL GROUP BY reason"
)
