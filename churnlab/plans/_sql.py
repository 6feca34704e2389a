"""Shared fragments of the SQL that states what some jobs return (their expected result).

The statements run on DuckDB over the job's tables registered as views under
their table names; tests compare each job with its statement.
"""

from __future__ import annotations

from churnlab.schemas import ACCOUNT_COLUMNS, CUSTOMER_COLUMNS
from churnlab.vocab import CATEGORY_VOCAB

# Characters trimmed from exported text: space, tab, carriage return, U+00A0.
WS = "' ' || chr(9) || chr(13) || chr(160)"


def trimmed(col: str) -> str:
    return f"trim({col}, {WS})"


def key_expr(col: str = "customerID") -> str:
    return f"nullif(upper({trimmed(col)}), '')"


def canonical_expr(col: str) -> str:
    whens = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in CATEGORY_VOCAB[col])
    return f"(CASE lower({trimmed(col)}) {whens} END)"


def _reasons_expr() -> str:
    flags = [f"CASE WHEN {canonical_expr(c)} IS NULL THEN '{c}' END" for c in CATEGORY_VOCAB]
    flags.append("CASE WHEN SeniorCitizen IS NULL OR SeniorCitizen NOT IN (0, 1) "
                 "THEN 'SeniorCitizen' END")
    flags.append("CASE WHEN tenure IS NULL OR tenure < 0 OR tenure > 72 THEN 'tenure' END")
    flags.append("CASE WHEN MonthlyCharges IS NULL OR isnan(MonthlyCharges) "
                 "THEN 'MonthlyCharges' END")
    return ("list_sort(list_distinct(list_filter([" + ", ".join(flags)
            + "], lambda x: x IS NOT NULL)))")


_OTHER = ", ".join(c for c in ACCOUNT_COLUMNS if c != "customerID")

# current: latest version of each customer key.
CURRENT_CTE = f"""
keyed AS (
  SELECT *, {key_expr()} AS _key FROM account_snapshots
),
current AS (
  SELECT snapshot_id, line_no, landed_at, extracted_at, _key AS customerID,
         {', '.join(c for c in CUSTOMER_COLUMNS if c != 'customerID')}
  FROM (
    SELECT *, row_number() OVER (PARTITION BY _key ORDER BY extracted_at DESC, landed_at DESC,
                                 snapshot_id DESC, line_no DESC) AS _rn
    FROM keyed WHERE _key IS NOT NULL
  ) WHERE _rn = 1
)"""

# validated: current rows with reasons; analysis: valid rows in canonical spelling.
_CANON_SELECT = ", ".join(
    f"{canonical_expr(c)} AS {c}" if c in CATEGORY_VOCAB else c for c in CUSTOMER_COLUMNS)

ANALYSIS_CTE = CURRENT_CTE + f""",
validated AS (
  SELECT *, {_reasons_expr()} AS reasons FROM current
),
analysis AS (
  SELECT {_CANON_SELECT} FROM validated WHERE len(reasons) = 0
)"""

PLAIN_NUMBER_RE = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_number_expr(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({trimmed(col)}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST({trimmed(col)} AS DOUBLE) END")
