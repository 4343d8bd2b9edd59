"""Which copy of a redelivered line counts, kept in the state of a stream.

Copies of a line can arrive in any order and in any batch. The stream's state holds, for each line
key ``(file_id, byte_offset)``, the copy that counts so far. A better copy takes its place: the stream then
gives the old copy with sign -1 and the new one with sign 1. Adding up signed rows therefore always
gives what one batch run over all input would, and nothing is dropped for being late.

State and progress are Spark's own (state store and checkpoint). The state holds the text of
all counted lines; for large tables choose the RocksDB state store in the session's settings.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

LINE_SCHEMA = "file_id BIGINT, path STRING, file_name STRING, byte_offset BIGINT, line STRING, arrived_at TIMESTAMP"
#: Lines that begin within one stretch of this many bytes of a file share an entry of the state.
STRETCH_BYTES = 1 << 16


def line_changes(lines: DataFrame, text_first: bool = True) -> DataFrame:
    """Signed copies of the streamed ``lines``: their columns and ``sign``.

    The copy that counts is the one that :func:`wordcensus.operators.lines.first_arrivals` chooses.
    """

    def settle(key: tuple, batches: Iterable[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        def rank(copy: list) -> tuple:
            arrived, *texts = copy
            return (text_first and texts[0] is None, arrived, *((t is not None, t or "") for t in texts))

        counted = {int(k): v for k, v in json.loads(state.get[0]).items()} if state.exists else {}
        replaced = {}
        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            for offset, *copy in zip(*(batch[c] for c in ("byte_offset", "arrived", "line", "file_name", "path"))):
                old = counted.get(offset)
                if old is None or rank(copy) < rank(old):
                    replaced.setdefault(offset, old)
                    counted[offset] = copy
        if replaced:
            state.update((json.dumps(counted),))
            rows = [(key[0], o, *old, -1) for o, old in replaced.items() if old]
            rows += [(key[0], o, *counted[o], 1) for o in replaced]
            yield pd.DataFrame(rows, columns=["file_id", "byte_offset", "arrived", "line", "file_name", "path", "sign"])

    keyed = lines.select(
        "file_id", F.floor(F.col("byte_offset") / STRETCH_BYTES).alias("stretch"), "byte_offset",
        F.unix_micros("arrived_at").alias("arrived"), "line", "file_name", "path")
    return keyed.groupBy("file_id", "stretch").applyInPandasWithState(
        settle, "file_id BIGINT, byte_offset BIGINT, arrived BIGINT, line STRING, file_name STRING, path STRING, sign INT",
        "counted STRING", "append", GroupStateTimeout.NoTimeout,
    ).select("file_id", "path", "file_name", "byte_offset", "line", F.timestamp_micros("arrived").alias("arrived_at"), "sign")
