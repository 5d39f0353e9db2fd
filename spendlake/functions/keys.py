"""Cardholder and payee keys and their hashed ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.functions.text import remove_spaces

# Fillers written by the cleaning step.
WITHDRAWAL_TAX_ID = "OP00"
WITHDRAWAL_NAME = "SAQUE"
MISSING = "FALTANDO"
# A transaction type containing this word is a cash withdrawal.
WITHDRAWAL_WORD = "SAQUE"


def hash_key(c: Column) -> Column:
    """MD5 of the UTF-8 text in lower-case hex, without leading zeros.

    The ids are printed as a big integer, so about one in sixteen is shorter
    than 32 characters; stripping the zeros keeps ids stable with data that
    was already published that way.
    """
    return F.ltrim(F.md5(c), F.lit("0"))


def is_withdrawal(transaction_type: Column) -> Column:
    """A cash withdrawal is any transaction type that contains SAQUE."""
    return transaction_type.contains(WITHDRAWAL_WORD)


def cardholder_key(tax_id: Column, name: Column) -> Column:
    """Tax id followed by the name with U+0020 removed, no separator."""
    return F.concat(tax_id, remove_spaces(name))


def impute_payee(transaction_type: Column, tax_id: Column, name: Column) -> tuple[Column, Column]:
    """Withdrawals get OP00 / SAQUE; otherwise a blank field becomes FALTANDO.

    ``tax_id`` and ``name`` must already be trimmed.
    """
    w = is_withdrawal(transaction_type)
    imputed_tax_id = (
        F.when(w, F.lit(WITHDRAWAL_TAX_ID)).when(tax_id == "", F.lit(MISSING)).otherwise(tax_id)
    )
    imputed_name = F.when(w, F.lit(WITHDRAWAL_NAME)).when(name == "", F.lit(MISSING)).otherwise(name)
    return imputed_tax_id, imputed_name


def payee_key(tax_id: Column, name: Column) -> Column:
    """Imputed payee tax id followed by the imputed name without U+0020."""
    return F.concat(tax_id, remove_spaces(name))
