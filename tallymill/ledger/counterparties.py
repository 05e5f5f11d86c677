"""Resolve each journal's counterparty from its remark and from the documents it posted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, case_when
from tallymill.sources.tables import site_join_keys, site

# Remark formats written by the ERP modules, in priority order. Each entry maps a case-insensitive
# phrase that identifies the format to the regex that extracts the counterparty name.
NAME_PATTERNS = {
    "Supplier ": r"Supplier\s+(.+)$",
    "Customer:": r"Customer:\s*(.+?),",
    "Cust Name ": r"Cust Name\s+(.+?),\s*Cust ID",
    "Payment Dt": r",\s*([^,]+),\s*Payment Dt",
    "Voucher #": r"\d{2}/\d{2}/\d{4},\s*(.+?),\s*Reference\s+#",
}
# The same phrases, in priority order for determining the counterparty type.
COUNTERPARTY_TYPES = {
    "Customer:": "Customer",
    "Cust Name ": "Customer",
    "Supplier ": "Supplier",
    "Voucher #": "Vendor",
    "Payment Dt": "Vendor",
}
BILLING, PAYABLES = "I/N", "A/P"
JOURNAL_KEYS = ("origin", "journal_number")


def journals(doc_headers: DataFrame) -> DataFrame:
    """Return journal headers with `counterparty` and `counterparty_type` parsed from the remark.

    The name is empty, not null, when a remark contains a known phrase but does not match its regex.
    """
    remark_upper = F.col("_shouted")

    def remark_contains(phrase: str) -> Column:
        return remark_upper.contains(phrase.upper())

    headers = derive(
        doc_headers.filter("doc_type = 'JOURNAL'"), _shouted="upper(remark)"
    )
    return derive(
        headers,
        counterparty=case_when(
            (remark_contains(phrase), F.trim(F.regexp_extract("remark", pattern, 1)))
            for phrase, pattern in NAME_PATTERNS.items()
        ),
        counterparty_type=case_when(
            (remark_contains(phrase), party_type)
            for phrase, party_type in COUNTERPARTY_TYPES.items()
        ),
    ).selectExpr(
        *site(headers),
        *JOURNAL_KEYS,
        "year_period",
        "counterparty",
        "counterparty_type",
        "remark AS journal_remark",
    )


def resolve_journal_parties(doc_headers: DataFrame, parties: DataFrame) -> DataFrame:
    """Return one `party_name` per billing or payables journal: the minimum across its invoices or vouchers.

    A journal often posts many documents. Keeping one name prevents fan-out when joining to its lines.
    """
    posted_headers = doc_headers.filter(
        "doc_type IN ('INVOICE', 'VOUCHER') AND journal_number IS NOT NULL"
    )
    documents = posted_headers.selectExpr(
        *site(posted_headers),
        "journal_number",
        "party_key",
        "IF(doc_type = 'INVOICE', 'CUSTOMER', 'SUPPLIER') AS party_type",
        f"IF(doc_type = 'INVOICE', '{BILLING}', '{PAYABLES}') AS origin",
    )
    return (
        documents.join(parties, site_join_keys(parties, "party_key", "party_type"))
        .groupBy(*site_join_keys(documents, "journal_number", "origin"))
        .agg(F.expr("min(party_name) AS party_name"))
    )
