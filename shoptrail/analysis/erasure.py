"""Erase the given accounts' data from the raw tables. Remaining rows are unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.analysis.actions import NULL_ID_SENTINEL, has_session
from shoptrail.functions import ad_lines
from shoptrail.operators.lookups import lookup_join
from shoptrail.workspace import materialize


def get_distinct_account_ids(accounts: DataFrame) -> DataFrame:
    """Return distinct ``user_id`` values, excluding the sentinel id shared by all guests."""
    return (
        accounts.select("user_id").filter(col("user_id") != NULL_ID_SENTINEL).distinct()
    )


def rows_without(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Drop rows whose ``user_id`` is in ``accounts``."""
    return lookup_join(rows, accounts, ["user_id"], "anti").select(rows.columns)


def actions_without(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Drop the accounts' actions, along with any guest actions in their sessions."""
    is_guest = col("user_id").eqNullSafe(NULL_ID_SENTINEL)
    user_sessions = raw.filter(~is_guest & has_session()).select(
        "user_id", "session_id"
    )
    account_sessions = (
        lookup_join(user_sessions, accounts, ["user_id"], "semi")
        .select("session_id")
        .distinct()
    )
    retained_guest_actions = lookup_join(
        raw.filter(is_guest), materialize(account_sessions), ["session_id"], "anti"
    )
    return rows_without(raw.filter(~is_guest), accounts).unionByName(
        retained_guest_actions
    )


def messages_without(messages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Drop ad messages that reference any of the accounts, even if they are otherwise malformed."""
    keyed_messages = messages.withColumn(
        "user_id", ad_lines.extract_user_id(col("line"))
    )
    return rows_without(keyed_messages, accounts).drop("user_id")
