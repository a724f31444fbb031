"""Hash-partitioned n-gram tables with distributed aggregation and lookup.

A corpus has about as many distinct trigrams as tokens, so one row per n-gram would make every shuffle many times
larger than the text. Instead, a table stores one row (n, shard, grams, values) of packed arrays per partition, and a
source sends its data for a partition as one such row, called a message. A source sends each n-gram only once,
which avoids hot keys.

The numbers of sources and partitions both grow with the corpus, which would shrink messages to single n-grams. To
prevent this, a source addresses at most ``MAX_PARCELS`` partition ranges, and relays merge each range's messages
and repartition them for the next hop.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hearthrisk.llm.arrays import bounded_slices
from hearthrisk.llm.ngram_arrays import (
    deduplicate_ngrams,
    partition_by_shard,
    find_ngram_indices,
    pack_rows,
    pack_ngrams,
    unpack_rows,
    unpack_ngrams,
)

TABLE_SCHEMA = "n bigint, shard bigint, grams binary, values binary"
MESSAGE_SCHEMA = f"source bigint, {TABLE_SCHEMA}"
MAX_PARCELS = 512

_REQUEST_BATCH_BYTES = 4 << 20
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "source": pa.int64(),
        "n": pa.int64(),
        "shard": pa.int64(),
        "grams": pa.binary(),
        "values": pa.binary(),
    }
)

# Returns the stored values for an n-gram set, one row per value field. Missing n-grams get 0.
FetchFn = Callable[[np.ndarray], np.ndarray]


class Route(NamedTuple):
    """One shuffle hop to a table of ``shards`` partitions. A message's ``shard`` addresses ``width`` of them."""

    shards: int
    width: int
    fan_out: int

    @classmethod
    def to(cls, shards: int) -> "Route":
        """Return the first hop of the shortest route, with fan-out balanced across hops."""
        hops = next(hops for hops in count(1) if MAX_PARCELS**hops >= shards)
        fan_out = math.ceil(shards ** (1 / hops))
        return cls(shards, fan_out ** (hops - 1), fan_out)

    def onward(self) -> "Route":
        return self._replace(width=self.width // self.fan_out)


def build_messages(
    source: int, grams: np.ndarray, values: Sequence[np.ndarray], route: Route
) -> pa.Table:
    """Partition an n-gram set and its value rows, if any, into one message per shard range."""
    rows = [
        {
            "source": source,
            "n": len(grams),
            "shard": shard,
            "grams": pack_ngrams(grams.take(indices, axis=1)),
            "values": (
                pack_rows([row[indices] for row in values]) if len(values) else None
            ),
        }
        for shard, indices in partition_by_shard(
            grams, route.shards, route.width
        ).items()
    ]
    return pa.Table.from_pylist(rows, _MESSAGE_ARROW_SCHEMA)


def emit_messages(
    sources: DataFrame, message_fn: Callable[[pa.StructScalar], Iterable[pa.Table]]
) -> DataFrame:
    """Apply ``message_fn`` to each source row and return the resulting messages."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.to_struct_array():
                for messages in message_fn(source):
                    yield from messages.to_batches()

    return sources.mapInArrow(process_batches, MESSAGE_SCHEMA)


def group_by_partition(
    messages_df: DataFrame, route: Route, dtype: type
) -> GroupedData:
    """Group messages by target partition (n, shard) for summing, pre-aggregating their values at each relay."""
    if route.width == 1:
        return messages_df.groupBy("n", "shard")

    def forward_sums(messages: pa.Table) -> pa.Table:
        return build_messages(
            messages["relay"][0].as_py(), *sum_by_ngram(messages, dtype), route.onward()
        )

    return group_by_partition(
        _group_by_relay(messages_df, route, 1).applyInArrow(
            forward_sums, MESSAGE_SCHEMA
        ),
        route.onward(),
        dtype,
    )


def sum_by_ngram(messages: pa.Table, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ``messages`` and their summed values, independent of message order."""
    messages = messages.sort_by("source")
    grams, inverse = deduplicate_ngrams(np.hstack(_unpack_ngram_sets(messages)))
    values = np.hstack(
        [unpack_rows(data) for data in messages["values"].to_pylist()]
    ).view(dtype)
    return grams, np.array([np.bincount(inverse, row) for row in values]).astype(dtype)


def lookup_ngrams(
    sources: DataFrame,
    table: DataFrame,
    route: Route,
    query_fn: Callable[[pa.StructScalar], Iterable[np.ndarray]],
    result_fn: Callable[[pa.StructScalar, FetchFn], pa.Table],
    schema: str,
    replicas: int = 1,
    prefetched: DataFrame | None = None,
) -> DataFrame:
    """Look up the n-gram sets from ``query_fn`` for each source row and build its output with ``result_fn``.

    Rows must be unique by ``source`` and request at most one set per n-gram order. Each partition is replicated
    across ``replicas`` tasks so that a small table can serve a large corpus. To avoid shuffling the whole table at
    once, pass the :func:`fetch_responses` output for other orders as ``prefetched``.
    """

    def build_result(source: pa.Table, answers: pa.Table) -> pa.Table:
        return result_fn(
            source.to_struct_array()[0], partial(_merge_responses, answers, route)
        )

    responses = fetch_responses(sources, table, route, query_fn, replicas)
    responses = responses if prefetched is None else responses.union(prefetched)
    return (
        sources.groupBy("source")
        .cogroup(responses.groupBy("source"))
        .applyInArrow(build_result, schema)
    )


def fetch_responses(
    sources: DataFrame,
    table: DataFrame,
    route: Route,
    query_fn: Callable[[pa.StructScalar], Iterable[np.ndarray]],
    replicas: int = 1,
) -> DataFrame:
    """Return messages with the table's values for the n-gram sets that ``query_fn`` yields for each source row."""

    def build_requests(source: pa.StructScalar) -> Iterator[pa.Table]:
        return (
            build_messages(source["source"].as_py(), grams, [], route)
            for grams in query_fn(source)
        )

    return _serve_requests(
        emit_messages(sources, build_requests), table, route, replicas
    )


def _serve_requests(
    requests: DataFrame, table: DataFrame, route: Route, replicas: int
) -> DataFrame:
    """Return one response per request message, routed back through the relays that forwarded the request."""
    if route.width == 1:
        group_cols = ["n", "shard", "replica"]
        salted_requests = requests.withColumn(
            "replica", F.pmod(F.hash("source"), replicas)
        )
        replicated_table = table.withColumn(
            "replica", F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))
        )
        return (
            salted_requests.groupBy(group_cols)
            .cogroup(replicated_table.groupBy(group_cols))
            .applyInArrow(_lookup_in_partition, MESSAGE_SCHEMA)
        )

    def forward_requests(messages: pa.Table) -> pa.Table:
        return build_messages(
            messages["relay"][0].as_py(),
            deduplicate_ngrams(np.hstack(_unpack_ngram_sets(messages)))[0],
            [],
            route.onward(),
        )

    def relay_responses(messages: pa.Table, answers: pa.Table) -> pa.Table:
        def fetch(queries: np.ndarray) -> np.ndarray:
            grams, inverse = deduplicate_ngrams(queries)
            return _merge_responses(answers, route.onward(), grams).take(
                inverse, axis=1
            )

        return _build_responses(messages, fetch)

    relay_groups = _group_by_relay(requests, route, replicas)
    responses = _serve_requests(
        relay_groups.applyInArrow(forward_requests, MESSAGE_SCHEMA),
        table,
        route.onward(),
        replicas,
    )
    return relay_groups.cogroup(responses.groupBy("n", "source")).applyInArrow(
        relay_responses, MESSAGE_SCHEMA
    )


def _group_by_relay(messages_df: DataFrame, route: Route, replicas: int) -> GroupedData:
    """Group messages by (n, relay).

    Each shard range has one relay per task serving it, so a relay holds no more data than one of those tasks.
    """
    relays_per_range = route.width * replicas
    relay_id = F.col("shard") * relays_per_range + F.pmod(
        F.hash("source"), relays_per_range
    )
    return messages_df.withColumn("relay", relay_id).groupBy("n", "relay")


def _lookup_in_partition(requests: pa.Table, partition: pa.Table) -> pa.Table:
    if not len(requests):
        return _MESSAGE_ARROW_SCHEMA.empty_table()
    stored_grams = unpack_ngrams(partition["grams"][0].as_py())
    values = np.pad(unpack_rows(partition["values"][0].as_py()), [(0, 0), (0, 1)])

    def fetch(queries: np.ndarray) -> np.ndarray:
        return values.take(find_ngram_indices(stored_grams, queries), axis=1)

    sizes = pc.binary_length(requests["grams"]).to_numpy()
    batch_slices = bounded_slices(sizes, max(partition.nbytes, _REQUEST_BATCH_BYTES))
    return pa.concat_tables(
        _build_responses(requests[batch_slice], fetch) for batch_slice in batch_slices
    )


def _build_responses(requests: pa.Table, fetch: FetchFn) -> pa.Table:
    query_sets = _unpack_ngram_sets(requests)
    values = np.split(
        fetch(np.hstack(query_sets)),
        np.cumsum([grams.shape[1] for grams in query_sets])[:-1],
        axis=1,
    )
    columns = [
        requests["source"],
        requests["n"],
        requests["shard"],
        [None] * len(query_sets),
        list(map(pack_rows, values)),
    ]
    return pa.table(columns, schema=_MESSAGE_ARROW_SCHEMA)


def _merge_responses(answers: pa.Table, route: Route, grams: np.ndarray) -> np.ndarray:
    """Merge the responses for one n-gram set into a value array aligned with the columns of ``grams``."""
    answers = answers.filter(pc.equal(answers["n"], len(grams))).sort_by("shard")
    positions = np.empty(grams.shape[1], np.int64)
    positions[
        np.concatenate(
            list(partition_by_shard(grams, route.shards, route.width).values())
        )
    ] = np.arange(len(positions))
    return np.hstack(
        [unpack_rows(data) for data in answers["values"].to_pylist()]
    ).take(positions, axis=1)


def _unpack_ngram_sets(messages: pa.Table) -> list[np.ndarray]:
    return [unpack_ngrams(data) for data in messages["grams"].to_pylist()]
