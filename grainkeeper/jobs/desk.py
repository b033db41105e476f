"""The support desk's source tables and the models built from them."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainkeeper.operators.dedup import keep_first, keep_latest
from grainkeeper.operators.rollups import rollup_children
from grainkeeper.plans.chain import JoinChain
from grainkeeper.sources.extracts import Extracts

# Ingestion timestamp column. A record's most recently synced row is its current version.
SYNCED_AT = "synced_at"

# Record id column for each table that is synced repeatedly.
RECORD_ID_COLUMNS = {
    "crm_accounts": "account_id",
    "crm_contacts": "contact_id",
    "crm_cases": "case_id",
    "crm_case_comments": "comment_id",
}
BASE_MODELS = (*RECORD_ID_COLUMNS, "crm_users")

# Account and case attributes included in the marts.
ACCOUNT_DETAIL_COLUMNS = ["account_name", "industry", "segment"]
CASE_DETAIL_COLUMNS = ["subject", "priority", "status"]

# Sort descending by these columns to find a customer's latest record.
USER_ORDER_COLUMNS = ["created_at", "user_id"]

# Start dates of the year's second and third loads.
LOAD_START_DATES = (datetime.date(2025, 7, 1), datetime.date(2025, 10, 1))

# Column aliases for the comment rollup in the marts.
COMMENT_ROLLUP_ALIASES = {
    "child_count": "comment_count",
    "latest_value": "latest_comment_date",
}


def newest_user_records(users: DataFrame) -> DataFrame:
    """Return the name and email from each customer's latest record. Guests form a single group."""
    latest_first = [F.desc_nulls_last(column) for column in USER_ORDER_COLUMNS]
    return keep_first(users, "customer_id", latest_first).select(
        "customer_id", "name", "email"
    )


class SupportDeskDataset(Extracts):
    """Support desk extracts loaded from a single directory."""

    @property
    def accounts(self) -> DataFrame:
        return self["crm_accounts"]

    @property
    def contacts(self) -> DataFrame:
        return self["crm_contacts"]

    @property
    def cases(self) -> DataFrame:
        return self["crm_cases"]

    @property
    def comments(self) -> DataFrame:
        return self["crm_case_comments"]

    @property
    def users(self) -> DataFrame:
        return self["crm_users"]

    @property
    def plans(self) -> DataFrame:
        return self["account_plans"]

    def current(self, name: str, *columns: str) -> DataFrame:
        """Return the id and the given columns from the latest version of each record in a table."""
        return keep_latest(self[name], RECORD_ID_COLUMNS[name], SYNCED_AT, columns)

    def account_cases(self) -> JoinChain:
        """Left join accounts to cases. An account with no cases gets one null-padded row."""
        accounts = self.accounts.select("account_id", *ACCOUNT_DETAIL_COLUMNS)
        cases = self.cases.select(
            "account_id", "case_id", *CASE_DETAIL_COLUMNS, "created_date"
        )
        return JoinChain.of(accounts, "crm_accounts").left_join(
            cases, "account_id", "crm_cases"
        )

    def account_case_comments(
        self, account_cases: DataFrame | None = None
    ) -> JoinChain:
        """Left join accounts to cases and comments. The result fans out on ``case_id``.

        Args:
            account_cases: Materialized account-case mart to reuse instead of recomputing the join.
        """
        comment_date = F.col("created_date").alias("comment_created_date")
        comments = self.comments.select(
            "case_id", "comment_id", "comment_body", comment_date
        )
        return self._dated_cases(account_cases).left_join(
            comments, "case_id", "crm_case_comments"
        )

    def account_cases_with_fix(
        self, account_cases: DataFrame | None = None
    ) -> DataFrame:
        """Return accounts and their cases, with comments aggregated to a count and latest date."""
        cases = self._dated_cases(account_cases)
        aggregated = rollup_children(
            cases, self.comments, "case_id", cases.columns, "comment_id", "created_date"
        )
        return aggregated.withColumnsRenamed(COMMENT_ROLLUP_ALIASES)

    def distinct_account_cases(self) -> JoinChain:
        """Return the rows of ``account_cases_with_fix`` without the rollup, for cheap counting."""
        chain = self.account_cases()
        for index, member in enumerate(chain.members):
            chain = chain.with_table(index, member.table.distinct(), like=member.table)
        return chain

    def _dated_cases(self, account_cases: DataFrame | None) -> JoinChain:
        chain = (
            self.account_cases()
            if account_cases is None
            else JoinChain.of(account_cases, "account_cases")
        )
        cases = chain.members[-1].table
        return chain.with_table(
            -1, cases.withColumnRenamed("created_date", "case_created_date")
        )
