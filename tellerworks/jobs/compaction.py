"""Compact the small folders created by appends, either in full or incrementally while a stream runs."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tellerworks.jobs.ledger import ledger_month
from tellerworks.schema import TRANSACTIONS
from tellerworks.sources.files import HadoopFileSystem
from tellerworks.sources.store import Store

FOLDERS_PER_MERGE = 8
SMALLEST_TIER_BYTES = 2**20
FULL_FOLDER_BYTES = 2**30

Reduction = Callable[[DataFrame], DataFrame]


def compact(store: Store) -> None:
    """Compact every table to one folder per partition, moving unpartitioned transactions into monthly partitions."""
    with store.commit():
        for name in store.names():
            if name == TRANSACTIONS.name and None in store.parts(name):
                store.replace(
                    name, store.read(name, parts=()), ledger_month(), parts=()
                )
            _compact_folders(
                store, name, _group_folders_by_partition(store, name, at_least=2)
            )


def compact_small_folders(
    store: Store, name: str, reduce: Reduction | None = None
) -> None:
    """Run size-tiered compaction, merging a partition's folders once `FOLDERS_PER_MERGE` are of similar size.

    Running this after every append keeps the folder count low and rewrites a row only once per eightfold growth of
    its folder. `reduce` may drop rows superseded by others in the same merge.
    """
    fs = HadoopFileSystem(store.spark, store.root)
    folders_to_compact = {}
    for partition, folders in _group_folders_by_partition(
        store, name, at_least=FOLDERS_PER_MERGE
    ).items():
        tiers = defaultdict(list)
        for folder in folders:
            if (
                store.relative(folder) != folder
                and (size := fs.size(folder)) < FULL_FOLDER_BYTES
            ):
                tiers[
                    math.ceil(
                        math.log(max(size / SMALLEST_TIER_BYTES, 1), FOLDERS_PER_MERGE)
                    )
                ].append(folder)
        if eligible := [
            folder
            for tier in tiers.values()
            if len(tier) >= FOLDERS_PER_MERGE
            for folder in tier
        ]:
            folders_to_compact[partition] = eligible
    with store.commit():
        _compact_folders(store, name, folders_to_compact, reduce)


def _group_folders_by_partition(
    store: Store, name: str, at_least: int
) -> dict[str | None, list[str]]:
    folders_by_partition = defaultdict(list)
    for folder, partition in store.folders(name).items():
        folders_by_partition[partition].append(folder)
    return {
        partition: folders
        for partition, folders in folders_by_partition.items()
        if len(folders) >= at_least
    }


def _compact_folders(
    store: Store,
    name: str,
    folders_to_compact: Mapping[str | None, list[str]],
    reduce: Reduction | None = None,
) -> None:
    compacted = {}
    for partition, folders in folders_to_compact.items():
        df = store.read_paths(name, folders)
        compacted[partition] = reduce(df) if reduce else df
        store.unlist(name, folders)
    store.append_parts(name, compacted)
