"""The index of a set of WARC archives: every capture, ordered by URL key and time, with its place in its URL's history.

It is an external merge sort. The tasks that read the archives write sorted runs. Sampled keys cut all runs into ranges,
and each range's stretches are merged by a tree of losers (Knuth, "The Art of Computer Programming", 5.4.1). Ranges are
cut on the whole key, so a URL with a third of all captures spreads over a third of the tasks. A task reads its
stretches in blocks, in the order in which the merge needs them, so its memory does not grow with its range.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, pairwise, repeat
from operator import itemgetter
from typing import TypeVar
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from wearline.functions.sql import to_aliased_columns
from wearline.llm.batches import limit_arrow_batch_size, to_list_column, find_run_starts
from wearline.llm.tables import bounded_sample, stored
from wearline.llm.warc import (
    RECORD_SCHEMA,
    archive_paths,
    archive_records,
    repartition_archives,
)
from wearline.plans.sizing import MAX_SHARES

URL_PARTS = re.compile(
    r"[^:/?#]*://(?:[^/?#@]*@)?(?:www\d*\.)?(?P<host>[^/?#]*?)(?::80|:443|(?P<port>:\d+))?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)
SAMPLES_PER_RANGE = 16
RUN_SCHEMA = pa.schema(
    [("sort_key", pa.string()), ("url_key", pa.string()), *list(RECORD_SCHEMA)[:-1]]
)
HISTORY_FIELDS = pa.schema(
    {"position": pa.int64(), "capture_number": pa.int64(), "changed": pa.bool_()}
)

T = TypeVar("T")


def url_key(url: str) -> str:
    """The sort-friendly form of a URL, such as ``com,example)/a?x=1``: lower case, host reversed, parameters sorted.

    Scheme, user, ``www``, default port and fragment are dropped. What has no host is only lower-cased.
    """
    url = quote(url, string.punctuation).lower()
    if not (parts := URL_PARTS.fullmatch(url)):
        return url
    host, port, path, query = parts.groups("")
    parameters = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){path or '/'}{parameters}"


def loser_tree_merge(runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merges ascending runs with one comparison per level and item. Of equal items, the earlier run's comes first."""
    sources = [
        zip(repeat(False), run, repeat(number)) for number, run in enumerate(runs)
    ]
    if not sources:
        return
    # Leaves follow the inner nodes. Each inner node keeps the loser of its match, and an exhausted run always loses.
    winners = [None] * len(sources) + [next(source, (True,)) for source in sources]
    losers = [None] * len(sources)
    for node in reversed(range(1, len(sources))):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1]
    while not winner[0]:
        _, item, number = winner
        yield item
        winner = next(sources[number], (True,))
        node = len(sources) + number
        while node := node // 2:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]


def merge_blocks(
    batches: Iterable[pa.ListArray], held_rows: int
) -> Iterator[pa.StructArray]:
    """Merges sorted blocks of captures that arrive by their first ``sort_key``, about ``held_rows`` at a time.

    What lies up to the first key of the next block is final. The rest takes part in the next merge, as one run.
    """

    def merged(held: Sequence[pa.ListArray]) -> pa.StructArray:
        captures = pa.concat_arrays([blocks.flatten() for blocks in held])
        bounds = np.cumsum(
            np.concatenate([[0], *(blocks.value_lengths() for blocks in held)])
        ).tolist()
        entries = list(
            zip(
                captures.field("sort_key").to_numpy(zero_copy_only=False),
                range(len(captures)),
            )
        )
        runs = [entries[start:stop] for start, stop in pairwise(bounds)]
        return captures.take([row for _, row in loser_tree_merge(runs)])

    held, arrived = [], 0
    for blocks in batches:
        if arrived >= held_rows:
            captures = merged(held)
            final = pc.less_equal(
                captures.field("sort_key"), blocks[0][0]["sort_key"]
            ).true_count
            yield captures[:final]
            held, arrived = [to_list_column(captures[final:], [0])], 0
        held.append(blocks)
        arrived += len(blocks.flatten())
    if held:
        yield merged(held)


def build_sorted_runs(archives: DataFrame, run_rows: int = 50_000) -> DataFrame:
    """Reads the archives and stores their captures (``RUN_SCHEMA``) in sorted runs of at most ``run_rows``."""

    def capture(record: dict) -> dict:
        key = url_key(record["url"])
        place = f"{record['archive'].rpartition('/')[2]} {record['offset']:015d}"
        sort_key = f"{key} {record['date']} {record['record_id']} {place}"
        return {**record, "payload": None, "url_key": key, "sort_key": sort_key}

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in batched(
            map(
                capture,
                chain.from_iterable(map(archive_records, archive_paths(batches))),
            ),
            run_rows,
        ):
            yield pa.RecordBatch.from_pylist(
                sorted(run, key=itemgetter("sort_key")), RUN_SCHEMA
            )

    return stored(
        repartition_archives(archives).mapInArrow(
            sort_runs, from_arrow_schema(RUN_SCHEMA)
        ),
        "runs",
    )


def merge_runs(
    runs: DataFrame, range_rows: int = 20_000, held_rows: int = 50_000
) -> DataFrame:
    """Merges capture runs, of one crawl or of several, in ranges of about ``range_rows``.

    Adds each capture's ``position`` in the whole order and its ``capture_number`` for its URL key, both from 1, and
    whether its payload ``changed`` since the capture before; a first capture counts as changed. Captures at the same
    time are ordered by record id, and repeated records are all listed. No runs give no rows.

    There are at most ``MAX_SHARES`` ranges, so those of a huge index are larger. A task still holds no more than about
    twice ``held_rows`` captures and one batch of its input.
    """
    total = runs.count()
    samples = SAMPLES_PER_RANGE * min(math.ceil(total / range_rows), MAX_SHARES)
    keys = sorted(
        key
        for key, in bounded_sample(
            runs.select("sort_key"), "sort_key", samples, total
        ).collect()
    )
    cuts = np.array(keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE], object)
    # The one URL key per range whose history may go on in the next.
    open_keys = np.array([*(cut.partition(" ")[0] for cut in cuts), None], object)

    def cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sort_keys, url_keys = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("sort_key", "url_key")
            )
            ranges = np.searchsorted(cuts, sort_keys, "right")
            starts = np.flatnonzero(
                np.append(
                    True, (ranges[1:] != ranges[:-1]) | (sort_keys[1:] < sort_keys[:-1])
                )
            )
            still_open = np.add.reduceat(
                (url_keys == open_keys[ranges]).astype(np.int64), starts
            )
            stretches = to_list_column(batch.to_struct_array(), starts)
            yield pa.record_batch(
                {
                    "part": ranges[starts],
                    "still_open": still_open,
                    "captures": stretches,
                }
            )

    runs = runs.select(*RUN_SCHEMA.names)
    stretches = runs.mapInArrow(
        cut_runs,
        f"part long, still_open long, captures array<{runs.schema.simpleString()}>",
    )
    lead_ins, most_stretches = _compute_range_states(stretches, open_keys)
    # Between two merges, all but the first capture of one block per stretch can be left waiting.
    block_rows = 1 + held_rows // most_stretches
    starts = stretches.selectExpr(
        "*", f"explode(sequence(1, size(captures), {block_rows})) AS start"
    )
    blocks = starts.selectExpr(
        "part", f"slice(captures, start, {block_rows}) AS captures"
    ).repartition("part")
    blocks = blocks.sortWithinPartitions("part", blocks.captures[0].sort_key)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            (batch["part"][start].as_py(), batch["captures"][start:stop])
            for batch in batches
            for start, stop in pairwise(
                [*find_run_starts(batch["part"].to_numpy()).tolist(), len(batch)]
            )
        )
        for part, own in groupby(pieces, itemgetter(0)):
            before = lead_ins[part]
            for captures in merge_blocks(map(itemgetter(1), own), held_rows):
                numbered, before = _with_history(captures, before)
                yield numbered

    schema = from_arrow_schema(pa.schema([*list(RUN_SCHEMA)[1:], *HISTORY_FIELDS]))
    return limit_arrow_batch_size(blocks).mapInArrow(merge, schema)


def _with_history(
    ordered: pa.StructArray, before: tuple
) -> tuple[pa.RecordBatch, tuple]:
    """Adds ``HISTORY_FIELDS`` to the captures that follow a lead-in, and gives the lead-in of those after them."""
    captures = pa.RecordBatch.from_struct_array(ordered).drop_columns("sort_key")
    (position, last_key, number, last_digest), history = before, []
    for key, digest in zip(
        *(
            captures[name].to_numpy(zero_copy_only=False)
            for name in ("url_key", "payload_digest")
        )
    ):
        position = position + 1
        number = number + 1 if key == last_key else 1
        history.append((position, number, number == 1 or digest != last_digest))
        last_key, last_digest = key, digest
    for field, values in zip(HISTORY_FIELDS, zip(*history)):
        captures = captures.append_column(field, pa.array(values, field.type))
    return captures, (position, last_key, number, last_digest)


def _compute_range_states(
    stretches: DataFrame, open_keys: np.ndarray
) -> tuple[dict[int, tuple], int]:
    """The lead-in of each of the at most ``MAX_SHARES`` ranges, and the most stretches that any of them has.

    A lead-in is the position, URL key, number and digest of the capture before.
    """
    ranges = stretches.groupBy("part").agg(
        *to_aliased_columns(
            size="sum(size(captures))",
            still_open="sum(still_open)",
            last="max(element_at(captures, -1))",
            runs="count(*)",
        )
    )
    totals = sorted(
        ranges.select(
            "part", "size", "still_open", "last.payload_digest", "runs"
        ).collect()
    )
    lead_ins = {}
    position = 0
    key = None
    number = 0
    digest = None
    for part, size, still_open, last_digest, _ in totals:
        lead_ins[part] = position, key, number, digest
        number = still_open + (number if open_keys[part] == key else 0)
        position = position + size
        key = open_keys[part]
        digest = last_digest
    return lead_ins, max((one.runs for one in totals), default=1)
