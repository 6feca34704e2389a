"""Customer-record operators: landed lines, the current table, validation.

Every "latest version per customer" is an aggregate with ``max_by`` over a
total order, never a window partitioned by customer: partial aggregation folds
each partition's rows of a key into one before the shuffle, so a house account
holding a large share of all lines costs no more than any other key.  (The
carried row holds strings, so Spark runs it as a sort-based aggregate, which
spills instead of running out of memory.)
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.numbers import parse_plain_number
from churnlab.functions.text import canonical, customer_key, vocabulary_positions
from churnlab.schemas import ACCOUNT_COLUMNS, CUSTOMER_COLUMNS
from churnlab.vocab import CATEGORY_VOCAB, SENIOR_VALUES, TENURE_RANGE

# Total order of versions of one customer, oldest first.
VERSION_ORDER = ["extracted_at", "landed_at", "snapshot_id", "line_no"]
LINE_KEY = ["snapshot_id", "line_no"]


def distinct_lines(snapshots: DataFrame) -> DataFrame:
    """One row per landed line (snapshot_id, line_no); re-landed copies dropped."""
    return snapshots.dropDuplicates(LINE_KEY)


# A category's place among three bits: 0 for a text of its own, then the vocabulary, then null.
_PLACE_BITS = 3


def compact_lines(lines: DataFrame) -> DataFrame:
    """The same lines with all categories in one number, for shuffles and sorts of whole lines.

    A line with any category that is not spelled as in the vocabulary keeps all its
    texts beside it, so :func:`restored_lines` gives back exactly what was there.
    """
    places = [F.coalesce(F.array_position(F.array(*map(F.lit, values)), F.col(c)), F.lit(len(values) + 1))
              for c, values in CATEGORY_VOCAB.items()]
    number = reduce(lambda total, place: F.shiftleft(total, _PLACE_BITS).bitwiseOR(place), places)
    spelled = F.least(*places) > 0
    return lines.select(*[c for c in lines.columns if c not in CATEGORY_VOCAB], F.when(spelled, number).alias("_places"),
                        F.when(~spelled, F.array(*CATEGORY_VOCAB)).alias("_texts"))


def restored_lines(compact: DataFrame) -> DataFrame:
    """The landed lines that :func:`compact_lines` was given."""
    def text(i: int, values: list[str]) -> Column:
        place = F.shiftright("_places", _PLACE_BITS * (len(CATEGORY_VOCAB) - 1 - i)).bitwiseAND((1 << _PLACE_BITS) - 1)
        # The place after the last value is that of null.
        return F.coalesce(F.get(F.array(*map(F.lit, values)), place.cast("int") - 1), F.col("_texts")[i])

    texts = {c: text(i, values).alias(c) for i, (c, values) in enumerate(CATEGORY_VOCAB.items())}
    return compact.select(*[texts.get(c, F.col(c)) for c in ACCOUNT_COLUMNS])


def with_customer_key(df: DataFrame, column: str = "customerID", name: str = "_key") -> DataFrame:
    """Add the normalized customer key and drop rows without one."""
    return df.withColumn(name, customer_key(column)).filter(F.col(name).isNotNull())


def latest_by_key(df: DataFrame, key: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """For each key, the ``keep`` columns of the row greatest in ``order``.

    An aggregate (``max_by``) with map-side partial aggregation: skew-safe.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in keep])
    agg = df.groupBy(*key).agg(F.max_by(payload, ordering).alias("_row"))
    return agg.select(*key, *[F.col("_row")[c].alias(c) for c in keep])


def current_accounts(snapshots: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version of each customer, with the normalized key as customerID.

    Merging is a max over a total order, so it is associative, commutative and
    idempotent: merging files in any order, one at a time or again gives the
    same table.  ``columns`` limits the carried columns (customerID is always
    kept), so a job that needs one column does not read or shuffle the others.
    """
    wanted = ACCOUNT_COLUMNS if columns is None else [
        c for c in ACCOUNT_COLUMNS if c in set(columns) | {"customerID"}]
    keyed = with_customer_key(snapshots)
    others = [c for c in wanted if c != "customerID"]
    latest = latest_by_key(keyed, ["_key"], VERSION_ORDER, others)
    return latest.select(*[(F.col("_key") if c == "customerID" else F.col(c)).alias(c)
                           for c in wanted])


def merge_current(current: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Upsert newly landed lines into a current table (same columns as current_accounts)."""
    return current_accounts(current.select(*ACCOUNT_COLUMNS).unionByName(
        new_lines.select(*ACCOUNT_COLUMNS)))


def _canon(c: str) -> str:
    return f"_canon_{c}"


def _failure_checks() -> list[tuple[str, Column]]:
    """(check name, failed?) over a frame that carries the canonical columns."""
    checks = [(c, F.col(_canon(c)).isNull()) for c in CATEGORY_VOCAB]
    senior = F.col("SeniorCitizen")
    checks.append(("SeniorCitizen", F.coalesce(~senior.isin(*SENIOR_VALUES), F.lit(True))))
    tenure = F.col("tenure")
    lo, hi = TENURE_RANGE
    checks.append(("tenure", F.coalesce(~tenure.between(lo, hi), F.lit(True))))
    monthly = F.col("MonthlyCharges")
    checks.append(("MonthlyCharges", monthly.isNull() | F.isnan(monthly)))
    return checks


def failure_reasons() -> Column:
    """Sorted, distinct names of the failed checks (needs the canonical columns)."""
    flags = [F.when(cond, F.lit(name)) for name, cond in _failure_checks()]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flags))))


def validated_accounts(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Current records with ``reasons``, ``is_valid`` and categories in canonical spelling.

    ``keep`` names further columns to pass on as they are.

    Each category is matched against its vocabulary once; invalid rows keep
    their raw text, valid rows get the vocabulary spelling.
    """
    matched = current.select(*ACCOUNT_COLUMNS, *keep, *[
        canonical(c, values).alias(_canon(c)) for c, values in CATEGORY_VOCAB.items()])
    checked = matched.withColumn("reasons", failure_reasons()).withColumn(
        "is_valid", F.size("reasons") == 0)
    fixed = [
        (F.when(F.col("is_valid"), F.col(_canon(c))).otherwise(F.col(c))
         if c in CATEGORY_VOCAB else F.col(c)).alias(c)
        for c in ACCOUNT_COLUMNS
    ]
    return checked.select(*fixed, *keep, "reasons", "is_valid")


def validation_result(validated: DataFrame) -> DataFrame:
    """customerID, is_valid, reasons: the per-customer verdict."""
    return validated.select("customerID", "is_valid", "reasons")


def analysis_set(validated: DataFrame) -> DataFrame:
    """Valid customers, 21 customer columns, categories in canonical spelling."""
    return validated.filter(F.col("is_valid")).select(*CUSTOMER_COLUMNS)


# The positions of a line's categories are the digits of one number to this base.
_BASE_BITS = max((len(values) - 1).bit_length() for values in CATEGORY_VOCAB.values())
_OTHERS = [c for c in CUSTOMER_COLUMNS if c not in CATEGORY_VOCAB and c != "customerID"]


def with_packed_values(lines: DataFrame, name: str = "packed") -> DataFrame:
    """Add a line's customer values in little room, or null if a validation check fails.

    Categories are kept as positions in their vocabularies, all in one number.
    Versions can then be sorted and shuffled at a fraction of their size.
    """
    # One unknown category makes the whole number null.
    codes = F.aggregate(vocabulary_positions(CATEGORY_VOCAB), F.lit(0).cast("long"),
                        lambda number, place: F.shiftleft(number, _BASE_BITS) + place)
    failed = reduce(Column.__or__, [F.col("_codes").isNull(), *[check for c, check in _failure_checks() if c not in CATEGORY_VOCAB]])
    return lines.withColumn("_codes", codes).select(
        *lines.columns, F.when(~failed, F.struct(F.col("_codes").alias("codes"), *_OTHERS)).alias(name))


def unpacked_values(name: str = "packed") -> list[Column]:
    """The customer columns but for the id, categories in canonical spelling."""
    digits = {c: i for i, c in enumerate(reversed(CATEGORY_VOCAB))}

    def value(c: str) -> Column:
        if c not in CATEGORY_VOCAB:
            return F.col(name)[c]
        place = F.shiftright(F.col(name)["codes"], _BASE_BITS * digits[c]).bitwiseAND((1 << _BASE_BITS) - 1)
        return F.get(F.array(*map(F.lit, CATEGORY_VOCAB[c])), place.cast("int"))
    return [value(c).alias(c) for c in CUSTOMER_COLUMNS if c != "customerID"]


def analysis_set_from_snapshots(snapshots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw landed lines to the analysis set: each customer's latest line, if it is valid.

    ``keep`` names further columns of that line to pass on as they are.
    """
    lines = with_packed_values(with_customer_key(snapshots)).select("_key", *VERSION_ORDER, *[
        F.col(c).alias(f"_keep_{c}") for c in keep], "packed")
    latest = latest_by_key(lines, ["_key"], VERSION_ORDER, [*[f"_keep_{c}" for c in keep], "packed"])
    return latest.where(F.col("packed").isNotNull()).select(
        *[F.col(f"_keep_{c}").alias(c) for c in keep], F.col("_key").alias("customerID"), *unpacked_values())


def latest_validity(snapshots: DataFrame) -> DataFrame:
    """The file of each customer's latest line, and whether that line passes all validation checks."""
    lines = with_packed_values(with_customer_key(snapshots)).select(
        "_key", *VERSION_ORDER, F.col("packed").isNotNull().alias("is_valid"))
    return latest_by_key(lines, ["_key"], VERSION_ORDER, ["snapshot_id", "is_valid"])


def with_total_charges(df: DataFrame, name: str = "TotalCharges") -> DataFrame:
    """Replace the exported TotalCharges text by its parsed value (null when not a number)."""
    return df.withColumn(name, parse_plain_number("TotalCharges"))
