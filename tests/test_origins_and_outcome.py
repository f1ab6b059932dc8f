"""Hand-worked rows for the reports on how a token spread, and random trees. All input is made up."""

import datetime as dt
import random

from ledger import A, B, C, D, E, Z, addr, event, frame, rows, tx
from tokenledger.operators import airdrop, balances, delegation, origins
from tokenledger.operators.activity import block_clock
from tokenledger.operators.average_power import all_block_times, delegate_average_power
from tokenledger.schemas import BLOCK_TIMES


def test_trees_equal_a_walk_up_from_each_node(spark):
    rng = random.Random(5)
    parent = {n: n - 1 for n in range(1, 150)}  # one long chain
    parent |= {n: 149 for n in range(150, 300)}  # a crowd that came through its end
    parent |= {n: rng.randrange(300, n) for n in range(301, 400)}
    expected = {n: [n, 0, 0] for n in range(401)}  # 400 stands alone
    for n in range(401):
        at = n
        while at in parent:
            at = parent[at]
            expected[n][1] += 1
            expected[at][2] += 1
        expected[n][0] = at
    nodes = [(n, parent.get(n)) for n in range(401)]
    got = origins.climbed(spark.createDataFrame(nodes, "address long, up long"))
    assert {r.address: [r.origin, r.steps, r.brought_in] for r in got.collect()} == expected
    assert origins.climbed(spark.createDataFrame([], "address long, up long")).count() == 0


def test_a_chain_ends_where_the_sender_had_nothing_before(spark):
    log = [
        event(1, 100, 0, "Transfer", [Z, A, 9]),
        event(2, 100, 1, "Transfer", [A, A, 9]),
        event(3, 101, 0, "Transfer", [A, B, 5]),
        event(4, 102, 0, "Transfer", [D, C, 0]),
        event(5, 102, 1, "Transfer", [D, C, 1]),  # D only receives later
        event(6, 103, 0, "Transfer", [B, D, 1]),
        event(7, 104, 0, "Transfer", [C, D, 1]),
        event(8, 105, 0, "Transfer", [D, Z, 1]),
    ]
    got = origins.holder_origins(balances.transfers(frame(spark, log)))
    assert rows(got) == sorted(
        [(A, Z, 100, A, 0, 2), (B, A, 101, A, 1, 1), (C, D, 102, C, 0, 0), (D, B, 103, A, 2, 0)], key=repr
    )


def test_outcome_of_an_airdrop(spark):
    pool = addr(77)
    log = [
        event(1, 100, 0, "Transfer", [Z, pool, 100]),
        event(2, 100, 1, "Transfer", [Z, A, 5]),
        event(3, 100, 2, "Transfer", [A, B, 5]),  # before A's claim
        event(4, 101, 0, "DelegateChanged", [A, Z, C], tx_hash=tx(50)),
        event(5, 101, 1, "DelegateChanged", [A, C, D], tx_hash=tx(50)),
        event(6, 101, 2, "Transfer", [pool, A, 30], tx_hash=tx(50)),
        event(7, 102, 0, "Transfer", [pool, A, 10]),
        event(8, 102, 1, "Transfer", [A, E, 0]),
        event(9, 103, 0, "Transfer", [A, E, 15]),
        event(10, 103, 1, "DelegateChanged", [A, D, E]),
        event(11, 104, 0, "Transfer", [pool, B, 1]),
        event(12, 104, 1, "Transfer", [pool, pool, 1]),
    ]
    events = frame(spark, log)
    moved, current = balances.transfers(events), balances.current_token_balances(events)
    got = airdrop.airdrop_outcome(
        moved,
        delegation.delegation_changes(events),
        current,
        delegation.current_delegations(events, current),
        pool,
    )
    assert rows(got) == sorted([(A, 40, 101, 25, 103, D, E), (B, 1, 104, 6, None, None, None)], key=repr)


def test_average_power_by_month(spark):
    at = lambda month, day: int(dt.datetime(2023, month, day, tzinfo=dt.UTC).timestamp())
    log = [
        event(1, 90, 0, "Transfer", [Z, A, 9], ts=None),  # takes the first known time
        event(2, 100, 0, "DelegateVotesChanged", [A, 0, 50], ts=at(1, 31)),
        event(3, 100, 1, "DelegateVotesChanged", [A, 50, 310], ts=at(1, 31)),
        event(4, 101, 0, "DelegateVotesChanged", [A, 310, 100], ts=None),  # same time as block 100
        event(5, 102, 0, "DelegateVotesChanged", [A, 100, 300], ts=at(3, 1)),
        event(6, 103, 0, "DelegateVotesChanged", [B, 0, 100], ts=at(3, 11)),
        event(7, 104, 0, "Transfer", [Z, A, 9], ts=at(3, 21)),
    ]
    events = frame(spark, log)
    times = all_block_times(events, block_clock(events, spark.createDataFrame([], BLOCK_TIMES)))
    assert dict(rows(times)) == {
        90: at(1, 31), 100: at(1, 31), 101: at(1, 31), 102: at(3, 1), 103: at(3, 11), 104: at(3, 21)
    }
    power = delegation.delegate_power(events)
    got = {
        (r.delegate_address, r.month.month): (round(r.average_power, 9), round(r.share, 9))
        for r in delegate_average_power(power, times).collect()
    }
    assert got == {
        (A, 1): (round(100 / 31, 9), 1.0),
        (A, 2): (100.0, 1.0),
        (A, 3): (300.0, round(300 / 350, 9)),
        (B, 3): (50.0, round(50 / 350, 9)),
    }
    nothing = events.where("id < 0")
    none = all_block_times(nothing, block_clock(nothing, spark.createDataFrame([], BLOCK_TIMES)))
    assert delegate_average_power(power.where("false"), none).count() == 0
