"""tokenledger: balances, delegation and voting power of a governance token, on Spark.

The stored event log of one token contract (transfers, delegation changes, voting-power
changes) is cleaned, deduplicated and turned into balance histories, current balances,
holder rankings, delegate power and delegation tables, in batch or with Structured
Streaming. See ``tokenledger.jobs`` for ready-to-run jobs.
"""

__version__ = "0.1.0"
