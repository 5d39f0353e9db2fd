"""Column expressions shared by the statement and procurement jobs."""

from spendlake.functions.keys import (
    MISSING,
    WITHDRAWAL_NAME,
    WITHDRAWAL_TAX_ID,
    cardholder_key,
    hash_key,
    impute_payee,
    is_withdrawal,
    payee_key,
)
from spendlake.functions.parse import amount_text, parse_amount, parse_code, parse_date
from spendlake.functions.text import (
    CONTROL_AND_SPACE,
    SECRECY_PHRASE,
    fold_case,
    is_blank,
    remove_spaces,
    split_fields,
    strip_quotes,
    trim_field,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "MISSING",
    "SECRECY_PHRASE",
    "WITHDRAWAL_NAME",
    "WITHDRAWAL_TAX_ID",
    "amount_text",
    "cardholder_key",
    "fold_case",
    "hash_key",
    "impute_payee",
    "is_blank",
    "is_withdrawal",
    "parse_amount",
    "parse_code",
    "parse_date",
    "payee_key",
    "remove_spaces",
    "split_fields",
    "strip_quotes",
    "trim_field",
]
