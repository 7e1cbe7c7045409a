"""Column expressions that classify statement lines using the chart of accounts."""

from pyspark.sql import Column
from pyspark.sql.functions import array, length, substring

from claimbook.functions.text import as_column

# Title substring that identifies a claims expense account.
CLAIMS_ACCOUNT_DESCRIPTION = "Despesas com Eventos / Sinistros"

# Length of a leaf account code. Shorter codes are parent accounts that roll up their leaves.
LEAF_LENGTH = 9
# Length of the code prefix that identifies an account's group.
GROUP_LENGTH = 4


def is_claims_title(title: Column | str) -> Column:
    """Return whether the title contains ``CLAIMS_ACCOUNT_DESCRIPTION``, ignoring case; null for a null title."""
    title = as_column(title)
    # Fast path: almost every title either has the standard casing or lacks a slash (which is
    # case-independent), so substring checks usually avoid the regex.
    return title.contains(CLAIMS_ACCOUNT_DESCRIPTION) | (
        title.contains("/") & title.rlike(rf"(?i)\Q{CLAIMS_ACCOUNT_DESCRIPTION}\E")
    )


def is_leaf(account: Column | str = "conta_contabil") -> Column:
    """Return whether the code is a leaf account. Only leaves can be summed without double counting."""
    return length(account) == LEAF_LENGTH


def account_group(account: Column | str = "conta_contabil") -> Column:
    """Return the group prefix of the account code."""
    return substring(account, 1, GROUP_LENGTH)


def account_prefixes(account: Column | str = "conta_contabil") -> Column:
    """A leaf's code cut to each level of the hierarchy, from its first character to all of it."""
    return array(*(substring(account, 1, level) for level in range(1, LEAF_LENGTH + 1)))
