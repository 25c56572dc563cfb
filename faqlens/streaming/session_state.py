"""Per-session exit state for streams, exact whatever the arrival order.

Within a session ``seq`` numbers messages from 1, and every copy of one position carries
the same text. A message at position s may be passed on once positions 1..s-1 have all
been seen and none of them, nor the message itself, is an exit.

State is typed and keyed, so a message reads and writes its own entries only: the session's
progress, the ids already seen (redelivered copies are dropped here), and messages that wait for
an earlier position. A message that arrives in order never enters the waiting ones.

Positions missing in between hold later messages back however long they take, so no message
that follows an exit is ever let through. State never expires: a copy or a late message may
come at any time. A session whose exit was reached keeps its progress and ids, and nothing waits.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Row, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, which keyed state needs.

    A stream takes its settings along when it starts, so the session's own are put back.
    """
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


class ExitCut(StatefulProcessor):
    """Passes on each message before its session's exit, once.

    ``schema`` has the message columns, with ``msg_id``, ``seq`` and ``text`` among them.
    """

    def __init__(self, schema: T.StructType, exit_word: str) -> None:
        self.schema, self.exit_word = schema, exit_word

    def init(self, handle: StatefulProcessorHandle) -> None:
        # All positions up to ``front`` were seen.
        self.progress = handle.getValueState("progress", "front int, exit int")
        self.seen = handle.getMapState("seen", "msg_id long", "seq int")
        # Messages of one position have the places 0, 1, ...
        self.waiting = handle.getMapState("waiting", "seq int, place int", self.schema)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = front, exit_seq = tuple(self.progress.get() or (0, None))
        for row in rows:
            if (exit_seq is not None and row.seq >= exit_seq) or self.seen.containsKey((row.msg_id,)):
                continue
            self.seen.updateValue((row.msg_id,), (row.seq,))
            if row.text is not None and row.text.lower() == self.exit_word:
                exit_seq = row.seq
            elif row.seq <= front + 1:
                yield row
                front = max(front, row.seq)
            else:
                self.waiting.updateValue((row.seq, len(list(self._at(row.seq)))), tuple(row))
                continue
            while (exit_seq is None or front + 1 < exit_seq) and (released := list(self._at(front + 1))):
                front += 1
                for place, message in enumerate(released):
                    self.waiting.removeKey((front, place))
                    yield Row(*self.schema.names)(*message)
            if front + 1 == exit_seq:
                self.waiting.clear()
        if (front, exit_seq) != before:
            self.progress.update((front, exit_seq))

    def _at(self, seq: int) -> Iterator[tuple]:
        """The messages that wait at one position."""
        place = 0
        while self.waiting.containsKey((seq, place)):
            yield self.waiting.getValue((seq, place))
            place += 1

    def close(self) -> None:
        """Nothing is held outside the state."""
