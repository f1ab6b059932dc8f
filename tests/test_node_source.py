"""A stand-in for a node, made up for the test: one transfer in every seventh block."""

import pytest

from tokenledger.sources.node import register_node


def stand_in(head_file, most=20, broken=None):
    def head():
        with open(head_file) as f:
            return int(f.read())

    def fetch(kind, start, end):
        found = [b for b in range(start, end + 1) if b % 7 == 0 and kind == "Transfer"]
        if len(found) > most or broken in range(start, end + 1):
            raise RuntimeError("too many results")
        return [
            {
                "event": kind, "args": {"value": b}, "logIndex": 0, "transactionIndex": 0,
                "transactionHash": "0x0a", "address": "0xAB", "blockHash": b"\x01", "blockNumber": b,
            }
            for b in found
        ]

    return fetch, head


def test_ranges_that_the_node_refuses_are_halved(spark, tmp_path):
    file = tmp_path / "head"
    file.write_text("2000")
    register_node(spark, *stand_in(str(file)))
    read = spark.read.format("node_logs").option("start", 5)
    got = read.load().collect()
    assert sorted(r.blockNumber for r in got) == list(range(7, 2001, 7))
    assert got[0].args == {"value": str(got[0].blockNumber)} and got[0].transactionHash == b"\x0a"
    assert read.option("end", 14).load().count() == 2
    assert read.option("end", 4).load().count() == 0
    register_node(spark, *stand_in(str(file), broken=100))
    with pytest.raises(Exception, match="too many results"):
        spark.read.format("node_logs").load().collect()


def test_a_stream_goes_on_where_it_stopped(spark, tmp_path):
    file, out, checkpoint = (str(tmp_path / n) for n in ("head", "out", "checkpoint"))
    for newest in (300, 300, 1000):
        with open(file, "w") as f:
            f.write(str(newest))
        register_node(spark, *stand_in(file))
        stream = spark.readStream.format("node_logs").option("confirmations", 10).option("chunk", 90).load()
        query = stream.writeStream.option("checkpointLocation", checkpoint).format("parquet").start(out)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        stored = sorted(r.blockNumber for r in spark.read.parquet(out).collect())
        assert stored == list(range(0, newest - 9, 7))
