"""A walk between people and titles over links kept in blocks.

Links are dealt into blocks by title, people into groups by id, and both stay where they are
during the walk. Only numbers travel: a group sends each block the ranks of the people
linked there, in an order both know, and gets their new shares back in that order. So an
exchange takes eight bytes for each person of a block, however many links the person has in it.

Number lists are packed as bytes, one row for each block or pair of block and group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: ``monotonically_increasing_id`` counts from 0 in each partition and puts the partition's number above these bits.
NUMBER_BITS = 33

BLOCK_SCHEMA = "block int, title binary, person binary, weight binary, people binary, links binary"
ROUTE_SCHEMA = "group int, block int, number binary, links binary"
SHARE_SCHEMA = "group int, block int, value binary"
RANK_SCHEMA = "group int, value binary"


def _packed(*lists: np.ndarray) -> pa.Array:
    return pa.array([values.tobytes() for values in lists], pa.binary())


def _unpacked(table: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(cell.as_buffer(), kind) for cell in table[name]]


def _ints(values) -> pa.Array:
    return pa.array(values, pa.int32())


def link_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows (block, tconst, person) of one block as one row of numbered titles and people.

    A title's weight is one over its links. Links without a person count there but carry
    nothing; links without a title count for their person but lead nowhere.
    """
    rows = [batch for batch in batches if batch.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows).combine_chunks()
    titles = table["tconst"].chunk(0).dictionary_encode()
    missing = len(titles.dictionary)
    title = titles.indices.fill_null(missing).to_numpy()
    weight = 1.0 / np.maximum(np.bincount(title, minlength=missing + 1), 1)
    weight[missing] = 0.0
    title = title[table["person"].is_valid().to_numpy()]
    people, person, links = np.unique(table["person"].drop_null().to_numpy(), return_inverse=True, return_counts=True)
    order = np.argsort(title, kind="stable")
    yield pa.RecordBatch.from_arrays([
        _ints([table["block"][0].as_py()]), _packed(title[order].astype(np.int32)), _packed(person[order].astype(np.int32)),
        _packed(weight), _packed(people), _packed(links.astype(np.int32)),
    ], ["block", "title", "person", "weight", "people", "links"])


def routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block and group, the numbers of the group's people in the block and their links there."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for block, people, links in zip(table["block"], _unpacked(table, "people", np.int64), _unpacked(table, "links", np.int32)):
            groups, starts = np.unique(people >> NUMBER_BITS, return_index=True)
            numbers = (people & ((1 << NUMBER_BITS) - 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                _ints(groups), _ints([block.as_py()] * len(groups)),
                _packed(*np.split(numbers, starts[1:])), _packed(*np.split(links, starts[1:])),
            ], ["group", "block", "number", "links"])


def hand_on(known: pa.Table, rank: np.ndarray) -> pa.Table:
    """What each person of a group hands to one title, for every block with people of the group."""
    numbers, degree = _unpacked(known, "number", np.int32), np.zeros(len(rank))
    for number, links in zip(numbers, _unpacked(known, "links", np.int32)):
        degree[number] += links
    handed = rank / np.maximum(degree, 1)
    return pa.table({"group": known["group"], "block": known["block"], "value": _packed(*(handed[n] for n in numbers))})


def first_handed(known: pa.Table, rank: float) -> pa.Table:
    """The same when all people have the same rank."""
    return hand_on(known, np.full(_people(known), rank))


def _people(known: pa.Table) -> int:
    return 1 + max(int(number.max()) for number in _unpacked(known, "number", np.int32))


def share(block: pa.Table, handed: pa.Table) -> pa.Table:
    """What the people of a block get back from its titles, each title sharing evenly."""
    handed = handed.sort_by("group")  # people are listed by group
    values = _unpacked(handed, "value", np.float64)
    (title,), (person,) = _unpacked(block, "title", np.int32), _unpacked(block, "person", np.int32)
    (weight,) = _unpacked(block, "weight", np.float64)
    value = np.concatenate(values) if values else np.zeros(0)
    held = np.bincount(title, value[person], len(weight)) * weight
    got = np.bincount(person, held[title], len(value))
    ends = np.cumsum([len(v) for v in values])[:-1]
    shares = np.split(got, ends) if values else []
    return pa.table({"group": handed["group"], "block": handed["block"], "value": _packed(*shares)})


def gather(known: pa.Table, shares: pa.Table, restart: float, damping: float) -> np.ndarray:
    """The new ranks of a group's people, by number."""
    got = np.zeros(_people(known))
    numbers = _unpacked(known.sort_by("block"), "number", np.int32)
    for number, value in zip(numbers, _unpacked(shares.sort_by("block"), "value", np.float64)):
        got[number] += value
    return restart + damping * got


def group_ranks(known: pa.Table, rank: np.ndarray) -> pa.Table:
    return pa.table({"group": known["group"][:1], "value": _packed(rank)})


def person_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each person, from the ranks of whole groups."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for group, rank in zip(table["group"], _unpacked(table, "value", np.float64)):
            first = group.as_py() << NUMBER_BITS
            for start in range(0, len(rank), 100_000):
                part = rank[start:start + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(part)) + (first + start)), pa.array(part)], ["person", "rank"])
