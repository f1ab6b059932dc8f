"""One row per account, from the published tables, for a website or a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tokenledger.plans.store import EventStore

# Every published table gives its part of an account's row; one grouping puts them together.
ACCOUNT_OVERVIEW = """
SELECT address,
       coalesce(max(balance), 0) AS balance,
       coalesce(max(peak_balance), 0) AS peak_balance,
       max(holder_rank) AS holder_rank,
       max(delegate) AS delegate,
       coalesce(max(voting_power), 0) AS voting_power,
       coalesce(max(peak_power), 0) AS peak_power,
       count(delegated_by) AS delegators
FROM (
    SELECT address, current_balance AS balance, NULL AS peak_balance, NULL AS holder_rank,
           NULL AS delegate, NULL AS voting_power, NULL AS peak_power, NULL AS delegated_by
    FROM current_token_balances
    UNION ALL SELECT address, NULL, balance, NULL, NULL, NULL, NULL, NULL FROM token_balances
    UNION ALL SELECT address, NULL, NULL, rank, NULL, NULL, NULL, NULL FROM top_1000_holders
    UNION ALL SELECT delegator, NULL, NULL, NULL, delegate, NULL, NULL, NULL FROM current_delegations
    UNION ALL SELECT delegate, NULL, NULL, NULL, NULL, NULL, NULL, delegator FROM current_delegations
    UNION ALL SELECT delegate_address, NULL, NULL, NULL, NULL, voting_power, NULL, NULL
              FROM current_delegate_power
    UNION ALL SELECT delegate_address, NULL, NULL, NULL, NULL, NULL, voting_power, NULL FROM delegate_power
)
GROUP BY address
"""


def account_overview(store: EventStore) -> DataFrame:
    """Balance, rank, delegate and voting power of every account, as last published."""
    store.register_views()
    return store.spark.sql(ACCOUNT_OVERVIEW)
