"""The enriched claims table.

One claims row is one invoice line x one card of the encounter's member x
one provider row whose code equals the invoice's provider.  All joins are
inner: a null or unmatched key drops the row, repeated rows multiply, and
cards count whatever their status.

Plan shape.  The invoice *header* (invoice, provider, encounter, member
cards) is built first: the provider lookup is a size-checked broadcast and
the header is small next to the lines.  Invoice lines, the largest input,
are then shuffled exactly once, on ``invoice_id``, to meet the header.  The
result comes out hash-partitioned by invoice id, so per-invoice and
per-line aggregates over it need no further shuffle of the wide rows.
Hot members and hot invoices are split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.operators.joins import broadcast_if_small
from claimflow.schemas import CLAIMS_COLUMNS, CLAIMS_NO_PROVIDER_COLUMNS

# Lines that a preview follows to their partners, first few, then more.
PREVIEW_LINES = (100, 2_000)


def invoice_header(invoices: DataFrame, encounters: DataFrame, cards: DataFrame,
                   providers: DataFrame | None = None) -> DataFrame:
    """Invoices joined to providers (optional), encounters and member cards."""
    header = invoices.select(
        F.col("id").alias("invoiceid"), F.col("provider").alias("invoiceprovider"),
        "service_type", "diagnosed_date", "invoice_date", "encounter_id", "invoiced_amount")
    if providers is not None:
        prov = broadcast_if_small(providers.select(
            "mondayapi_id", F.col("mondayapi_code").alias("_provider_code"), "mondayapi_name"))
        header = header.join(prov, header["invoiceprovider"] == prov["_provider_code"])
    enc = encounters.select(
        F.col("id").alias("encountersid"), F.col("provider").alias("encountersprovider"),
        "encounter_code", "started_on", "member_id")
    header = header.join(enc, header["encounter_id"] == enc["encountersid"])
    crd = cards.select(F.col("id").alias("parquetsid"),
                       F.col("beneficiary_id").alias("_card_member"), "status", "card_type")
    return header.join(crd, header["member_id"] == crd["_card_member"])


def join_lines(invoice_lines: DataFrame, header: DataFrame, with_providers: bool = True) -> DataFrame:
    """Invoice lines joined to the invoice header, as claims columns."""
    lines = invoice_lines.select(
        F.col("id").alias("invoice_linesid"), F.col("invoice_id").alias("_line_invoice"),
        F.col("provider").alias("invoice_linesprovider"), F.col("name").alias("invoice_linesname"),
        "quantity", "price")
    joined = lines.join(header, lines["_line_invoice"] == header["invoiceid"])
    return joined.select(*(CLAIMS_COLUMNS if with_providers else CLAIMS_NO_PROVIDER_COLUMNS))


def enrich_claims(invoices: DataFrame, invoice_lines: DataFrame, encounters: DataFrame,
                  cards: DataFrame, providers: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """The claims table (22 columns), or the 20-column variant without providers.

    With ``tasks`` the lines meet their invoices in so many tasks, which
    adaptive execution does not merge.
    """
    header = invoice_header(invoices, encounters, cards, providers)
    if tasks is not None:
        invoice_lines = invoice_lines.repartition(tasks, "invoice_id")
        header = header.repartition(tasks, "invoiceid")
    return join_lines(invoice_lines, header, providers is not None)


def with_beneficiaries(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Claims rows with their member's details; rows without any stay, with nulls."""
    return (claims.join(members, claims["member_id"] == members["beneficiary_member"], "left")
            .drop("beneficiary_member"))


def with_past_providers(claims: DataFrame, periods: DataFrame) -> DataFrame:
    """``claims`` with the ``provider_name`` valid when the invoice's day ended (UTC), null if there was none.

    ``periods`` are the validity periods of one board's provider names.
    """
    end_of_day = F.date_add("invoice_date", 1).cast("timestamp")
    own = broadcast_if_small(periods.select(F.col("mondayapi_code").alias("_code"), "valid_from", "valid_to",
                                            F.col("mondayapi_name").alias("provider_name")))
    valid = (F.col("valid_from") < end_of_day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= end_of_day))
    return (claims.join(own, (F.col("invoiceprovider") == F.col("_code")) & valid, "left")
            .select(*claims.columns, "provider_name"))


def as_text(claims: DataFrame) -> DataFrame:
    """Every column as export text: null as empty text, wall-clock times without a zone."""
    def text(field: T.StructField):
        value = F.col(field.name).cast("string")
        if isinstance(field.dataType, T.TimestampNTZType):
            # A fraction of a second has all six digits.
            value = F.when(F.length(value) > 19, F.rpad(value, 26, "0")).otherwise(value)
        return F.coalesce(value, F.lit("")).alias(field.name)

    return claims.select(*[text(field) for field in claims.schema])


def preview(claims: DataFrame, n: int = 2) -> DataFrame:
    """A quick look: ``n`` rows of the table, in no particular order."""
    return claims.limit(n)


def early_preview(invoices: DataFrame, invoice_lines: DataFrame, encounters: DataFrame, cards: DataFrame,
                  providers: DataFrame, n: int = 2) -> DataFrame:
    """``n`` claims rows, found without the full join where a few lines already give them.

    The first lines are followed to their invoices, encounters and cards by
    key; all joins are inner, so rows found in parts of the tables are claims
    rows.  If too few lines have all their partners, the whole tables are joined.
    """
    spark = invoice_lines.sparkSession
    for size in PREVIEW_LINES:
        def partners(table: DataFrame, key: str, rows: list[Row], column: str) -> list[Row]:
            wanted = {row[column] for row in rows} - {None}
            return table.where(F.col(key).isin(*wanted)).take(size) if wanted else []

        lines = invoice_lines.take(size)
        invoiced = partners(invoices, "id", lines, "invoice_id")
        visits = partners(encounters, "id", invoiced, "encounter_id")
        held = partners(cards, "beneficiary_id", visits, "member_id")
        parts = [spark.createDataFrame(rows, table.schema) for rows, table in (
            (invoiced, invoices), (lines, invoice_lines), (visits, encounters), (held, cards))]
        claims = enrich_claims(*parts, providers)
        found = claims.take(n)
        if len(found) == n:
            return spark.createDataFrame(found, claims.schema)
        if len(lines) < size:
            break
    return preview(enrich_claims(invoices, invoice_lines, encounters, cards, providers), n)


def with_invoice_month(claims: DataFrame) -> DataFrame:
    """Add ``invoice_month``, the first day of the invoice date's month."""
    return claims.withColumn("invoice_month", F.trunc("invoice_date", "month"))


def join_losses(invoices: DataFrame, invoice_lines: DataFrame, encounters: DataFrame,
                cards: DataFrame, providers: DataFrame) -> DataFrame:
    """Rows each inner join of the refresh drops, counted on the raw tables.

    Anti joins keep rows with a null key (they match nothing), so a null
    key counts as a loss, as it does in the refresh.
    """
    def count_anti(left: DataFrame, right: DataFrame, cond, check: str) -> DataFrame:
        return (left.join(right, cond, "left_anti")
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(check).alias("check"), "rows"))

    # Key-only sides are deduplicated first (map-side combined), so a hot
    # key reaches the anti join as one row.
    inv = invoices.select("id", "encounter_id", "provider")
    line_keys = invoice_lines.select(F.col("invoice_id").alias("_k")).distinct()
    inv_ids = invoices.select(F.col("id").alias("_k")).distinct()
    enc_ids = encounters.select(F.col("id").alias("_k")).distinct()
    members = cards.select(F.col("beneficiary_id").alias("_k")).distinct()
    codes = broadcast_if_small(providers.select(F.col("mondayapi_code").alias("_k")).distinct())
    parts = [
        count_anti(inv, line_keys, inv["id"] == line_keys["_k"], "invoices_without_line"),
        count_anti(invoice_lines, inv_ids, invoice_lines["invoice_id"] == inv_ids["_k"],
                   "lines_without_invoice"),
        count_anti(inv, enc_ids, inv["encounter_id"] == enc_ids["_k"], "invoices_without_encounter"),
        count_anti(encounters, members, encounters["member_id"] == members["_k"],
                   "encounters_without_card"),
        count_anti(inv, codes, inv["provider"] == codes["_k"], "invoices_without_provider"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def version_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Invoices whose claims rows are not the same bag in two versions of the claims table.

    Only an invoice's number of rows and the sums of their digests meet, not the
    wide rows.  Two 64-bit hashes are summed, each in halves, which no sum
    overflows; that two different bags agree in all of them is beyond chance.
    """
    def digests(version: DataFrame, rows: str, none: str, sign: int) -> DataFrame:
        # A hash passes over nulls, so it is told where they are.
        columns = [*sorted(version.columns), *[F.col(c).isNull() for c in sorted(version.columns)]]
        hashes = [F.xxhash64(F.lit(seed), *columns) for seed in (1, 2)]
        halves = [half for h in hashes for half in (F.shiftright(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
        return version.groupBy("invoiceid").agg(
            F.count(F.lit(1)).alias(rows), F.lit(0).cast("long").alias(none),
            *[(F.sum(half) * sign).alias(f"_sum{i}") for i, half in enumerate(halves)])

    both = digests(old, "old_rows", "new_rows", 1).unionByName(digests(new, "new_rows", "old_rows", -1))
    sums = ["old_rows", "new_rows", *[c for c in both.columns if c.startswith("_sum")]]
    return (both.groupBy("invoiceid").agg(*[F.sum(c).alias(c) for c in sums])
            .where(" OR ".join(["old_rows <> new_rows", *[f"{c} <> 0" for c in sums[2:]]]))
            .select("invoiceid", "old_rows", "new_rows", F.expr(
                "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END").alias("change")))


# Reference SQL (DuckDB): the claims table over the raw tables, with the
# providers table available as ``providers``.
ENRICHED_CLAIMS_SQL = """
SELECT inv.id AS invoiceid, inv.provider AS invoiceprovider, inv.service_type, inv.diagnosed_date,
       inv.invoice_date, inv.encounter_id, inv.invoiced_amount,
       l.id AS invoice_linesid, l.provider AS invoice_linesprovider, l.name AS invoice_linesname,
       l.quantity, l.price,
       enc.id AS encountersid, enc.provider AS encountersprovider, enc.encounter_code, enc.started_on,
       enc.member_id,
       c.id AS parquetsid, c.status, c.card_type,
       p.mondayapi_id, p.mondayapi_name
FROM invoices inv
JOIN invoice_lines l ON inv.id = l.invoice_id
JOIN encounters enc ON inv.encounter_id = enc.id
JOIN cards c ON enc.member_id = c.beneficiary_id
JOIN providers p ON inv.provider = p.mondayapi_code
"""

# Reference SQL (DuckDB): the four-table variant without providers.
ENRICHED_CLAIMS_NO_PROVIDER_SQL = """
SELECT inv.id AS invoiceid, inv.provider AS invoiceprovider, inv.service_type, inv.diagnosed_date,
       inv.invoice_date, inv.encounter_id, inv.invoiced_amount,
       l.id AS invoice_linesid, l.provider AS invoice_linesprovider, l.name AS invoice_linesname,
       l.quantity, l.price,
       enc.id AS encountersid, enc.provider AS encountersprovider, enc.encounter_code, enc.started_on,
       enc.member_id,
       c.id AS parquetsid, c.status, c.card_type
FROM invoices inv
JOIN invoice_lines l ON inv.id = l.invoice_id
JOIN encounters enc ON inv.encounter_id = enc.id
JOIN cards c ON enc.member_id = c.beneficiary_id
"""

# Reference SQL (DuckDB): rows dropped by each inner join.
JOIN_LOSSES_SQL = """
SELECT 'invoices_without_line' AS "check", count(*) AS rows FROM invoices i
  WHERE NOT EXISTS (SELECT 1 FROM invoice_lines l WHERE l.invoice_id = i.id)
UNION ALL
SELECT 'lines_without_invoice', count(*) FROM invoice_lines l
  WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.id = l.invoice_id)
UNION ALL
SELECT 'invoices_without_encounter', count(*) FROM invoices i
  WHERE NOT EXISTS (SELECT 1 FROM encounters e WHERE e.id = i.encounter_id)
UNION ALL
SELECT 'encounters_without_card', count(*) FROM encounters e
  WHERE NOT EXISTS (SELECT 1 FROM cards c WHERE c.beneficiary_id = e.member_id)
UNION ALL
SELECT 'invoices_without_provider', count(*) FROM invoices i
  WHERE NOT EXISTS (SELECT 1 FROM providers p WHERE p.mondayapi_code = i.provider)
"""

# Over a ``claims`` relation: the text of every column in an export.
CLAIMS_TEXT_SQL = "SELECT " + ", ".join(
    f"""coalesce(strftime(started_on, '%Y-%m-%d %H:%M:%S')
      || CASE WHEN microsecond(started_on) % 1000000 = 0 THEN '' ELSE strftime(started_on, '.%f') END, '') AS started_on"""
    if c == "started_on" else f"coalesce(CAST({c} AS VARCHAR), '') AS {c}" for c in CLAIMS_COLUMNS) + " FROM claims"
