"""Multi-hop shuffle of numeric records between many blocks and shards, batched into large compressed messages.

One message per sender and destination address would produce a quadratic number of tiny messages. Instead, each sender
writes to a bounded number of address groups. Relay stages merge each group's messages and repartition them into finer
groups, until every group is a single address. No relay is needed if the number of addresses is within the fan-out.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from zonemeter.llm.arrays import (
    lengths_to_offsets,
    hash_rows,
    is_run_start,
    concat_ranges,
)
from zonemeter.llm.tasks import count_parts, batch_by_weight

FAN_OUT = 256
MESSAGE_SCHEMA = "to long, size long, runs binary, records binary"

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"to": pa.int64(), "size": pa.int64(), "runs": pa.binary(), "records": pa.binary()}
)
_MAX_BUFFERED_RECORDS = 1 << 20


def compress_array(values: np.ndarray, dtype: np.dtype) -> bytes:
    """Compress a numeric array with zstd, after a byte shuffle that groups bytes of equal significance."""
    values = np.ascontiguousarray(values, dtype).reshape(-1)
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def decompress_array(data: bytes, dtype: np.dtype) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(byte_planes, axis=1).view(dtype).reshape(-1)


def group_messages_by(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[object, Iterator[dict]]]:
    """Group rows by the ``key`` column. The batches must already be sorted by it."""
    slices = (
        batch.slice(start, 64)
        for batch in batches
        for start in range(0, len(batch), 64)
    )
    return groupby(
        (row for rows in slices for row in rows.to_pylist()), itemgetter(key)
    )


class Parcel(NamedTuple):
    """A batch of ``records``, one per column, in runs that each have a sender, a destination address and a length."""

    senders: np.ndarray
    addresses: np.ndarray
    lengths: np.ndarray
    records: np.ndarray

    @classmethod
    def of(cls, sender: int, addresses: np.ndarray, records: np.ndarray) -> "Parcel":
        """Build a parcel from one sender's records, given the destination address of each."""
        order = np.argsort(addresses, kind="stable")
        starts = np.flatnonzero(is_run_start(addresses[order]))
        lengths = np.diff(starts, append=len(order))
        return cls(
            np.full(len(starts), sender),
            addresses[order[starts]],
            lengths,
            records.take(order, axis=1),
        )

    def answered(self, responses: np.ndarray) -> "Parcel":
        """Return a parcel with one response per record, addressed to the original senders."""
        return Parcel(self.addresses, self.senders, self.lengths, responses)

    def reordered(self, order: np.ndarray) -> "Parcel":
        if (np.diff(order) > 0).all():
            return self
        record_indices = concat_ranges(
            lengths_to_offsets(self.lengths)[order], self.lengths[order]
        )
        return Parcel(
            *(run_field[order] for run_field in self[:3]),
            self.records.take(record_indices, axis=1)
        )

    def in_order_of(self, addresses: np.ndarray) -> np.ndarray:
        """Return all responses to one sender, in the order of the requests it sent to ``addresses``."""
        responses = np.empty_like(self.records)
        responses[:, np.argsort(addresses, kind="stable")] = self.reordered(
            np.argsort(self.senders)
        ).records
        return responses


@dataclass(frozen=True)
class MessageRouter:
    """Routes records of ``fields`` values of type ``dtype`` to ``addresses`` destinations, whose ids are arbitrary."""

    addresses: int
    fields: int
    dtype: np.dtype
    fan_out: int = FAN_OUT

    @property
    def hops(self) -> int:
        return next(hops for hops in count(1) if self.fan_out**hops >= self.addresses)

    def messages(self, parcel: Parcel, hop: int = 1) -> pa.RecordBatch:
        """Serialize a parcel into at most about ``fan_out`` rows of ``MESSAGE_SCHEMA``."""
        groups = (
            parcel.addresses
            if hop == self.hops
            else hash_rows([parcel.addresses]) % np.uint64(self.fan_out**hop)
        )
        order = np.argsort(groups, kind="stable")
        parcel, groups = parcel.reordered(order), groups[order]
        runs = np.stack(parcel[:3], dtype=np.int64, casting="unsafe")
        offsets = lengths_to_offsets(parcel.lengths)
        rows = [
            {
                "to": int(groups[start]),
                "size": offsets[end] - offsets[start],
                "runs": compress_array(runs[:, start:end], np.int64),
                "records": compress_array(
                    parcel.records[:, offsets[start] : offsets[end]], self.dtype
                ),
            }
            for start, end in pairwise(
                [*np.flatnonzero(is_run_start(groups)), len(groups)]
            )
        ]
        return pa.RecordBatch.from_pylist(rows, _MESSAGE_ARROW_SCHEMA)

    def opened(self, messages: Iterable[dict]) -> Parcel:
        """Deserialize any number of messages into a single parcel."""
        runs = [np.empty((3, 0), np.int64)]
        records = [np.empty((self.fields, 0), self.dtype)]
        for message in messages:
            runs.append(decompress_array(message["runs"], np.int64).reshape(3, -1))
            records.append(
                decompress_array(message["records"], self.dtype).reshape(
                    self.fields, -1
                )
            )
        return Parcel(*np.hstack(runs), np.hstack(records))

    def _relay(
        self, hop: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, group_messages in group_messages_by(batches, "to"):
            for message_batch in batch_by_weight(
                group_messages, itemgetter("size"), _MAX_BUFFERED_RECORDS
            ):
                yield self.messages(self.opened(message_batch), hop)

    def delivered(self, messages: DataFrame) -> DataFrame:
        """Route messages through the relay stages until ``to`` is the final address of every record in each message."""
        for hop in range(1, self.hops):
            # Salt each group across as many relays as it has addresses. The full sort makes task retries deterministic.
            salt = pmod(
                xxhash64("runs"), lit(count_parts(self.addresses, self.fan_out**hop))
            )
            shuffled_df = messages.repartition("to", salt).sortWithinPartitions(
                "to", "runs"
            )
            messages = shuffled_df.mapInArrow(
                partial(self._relay, hop + 1), MESSAGE_SCHEMA
            )
        return messages
