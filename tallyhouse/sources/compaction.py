"""Table compaction for read performance, and detection of unreferenced folders."""

from collections import defaultdict

from tallyhouse.sources import files
from tallyhouse.sources.store import Store, Table, Write

_TARGET_FILE_BYTES = 128 * 1024**2
_SMALL_FILE_BYTES = _TARGET_FILE_BYTES // 8
# Streams compact small-file folders once this many accumulate, and merge pending changes into the
# base table once they reach this fraction of its size. Both thresholds limit write amplification.
MANY_FOLDERS = 16
_CHANGE_COMPACTION_RATIO = 0.2


def compact(store: Store, table: Table) -> None:
    """Merge the table's pending changes and compact its small files, preserving partitioning.

    The table's contents are unchanged, and deleted rows are purged from all active files.
    This operation is idempotent.
    """
    table = store.table(table.name)
    if store.has(table.changes):
        _compact_changes(store, table)
    else:
        _merge_small_files(store, table, from_folders=1)


def compact_fragmented_tables(store: Store) -> None:
    """Compact tables fragmented by many commits. This is usually a no-op."""
    for table in store.tables():
        has_many_change_folders = (
            store.has(table.changes)
            and len(store.folders(table.changes)) >= MANY_FOLDERS
        )
        if has_many_change_folders and _get_total_bytes(
            store, table.changes
        ) >= _CHANGE_COMPACTION_RATIO * _get_total_bytes(store, table):
            _compact_changes(store, table)
    for table in store.tables():
        _merge_small_files(store, table, from_folders=MANY_FOLDERS)


def list_unreferenced_folders(store: Store) -> list[str]:
    """List paths not referenced by the latest commit, which can be expired once no reader uses them.

    Folders that a job is writing for the next commit are excluded.
    """
    paths = []
    for table_name in files.list_names(store.spark, store.root):
        referenced = (
            store.folders(Table(table_name)) if store.has(Table(table_name)) else {}
        )
        referenced_write_dirs = {folder.partition("/")[0] for folder in referenced}
        for write_dir in files.list_names(store.spark, f"{store.root}/{table_name}"):
            if write_dir in referenced or not store.has_passed(write_dir):
                continue
            folders = [write_dir]
            if write_dir in referenced_write_dirs:
                partition_dirs = files.list_names(
                    store.spark, f"{store.root}/{table_name}/{write_dir}"
                )
                folders = [
                    f"{write_dir}/{partition_dir}" for partition_dir in partition_dirs
                ]
            paths += [
                f"{store.root}/{table_name}/{folder}"
                for folder in folders
                if folder not in referenced
            ]
    return paths


def _compact_changes(store: Store, table: Table) -> None:
    total_bytes = _get_total_bytes(store, table) + _get_total_bytes(
        store, table.changes
    )
    store.commit(
        [
            table.replace(
                store.read(table).coalesce(total_bytes // _TARGET_FILE_BYTES + 1)
            )
        ]
    )


def _merge_small_files(store: Store, table: Table, from_folders: int) -> None:
    """Rewrite the small-file folders in each partition with at least ``from_folders`` of them."""
    folders_by_partition = defaultdict(list)
    for folder, partition in store.folders(table).items():
        folders_by_partition[partition].append(folder)
    folders_to_merge = []
    for folders in folders_by_partition.values():
        if len(folders) < from_folders:
            continue
        small_file_counts = {
            folder: n
            for folder in folders
            if (n := _count_small_files(store, table, folder))
        }
        if (
            len(small_file_counts) >= from_folders
            and sum(small_file_counts.values()) > 1
        ):
            folders_to_merge += small_file_counts
    if folders_to_merge:
        file_count = (
            _get_total_bytes(store, table, folders_to_merge) // _TARGET_FILE_BYTES + 1
        )
        compacted_df = store.read_folders(table, folders_to_merge).coalesce(file_count)
        store.commit([Write(table, compacted_df, replaces=frozenset(folders_to_merge))])


def _count_small_files(store: Store, table: Table, folder: str) -> int:
    """Return the number of files in ``folder`` if their average size is small, otherwise 0."""
    file_count = len(
        files.list_names(store.spark, f"{store.root}/{table.name}/{folder}")
    )
    return (
        file_count
        if _get_total_bytes(store, table, [folder]) < file_count * _SMALL_FILE_BYTES
        else 0
    )


def _get_total_bytes(
    store: Store, table: Table, folders: list[str] | None = None
) -> int:
    paths = (
        f"{store.root}/{table.name}/{folder}"
        for folder in folders or store.folders(table)
    )
    return sum(files.size(store.spark, path) for path in paths)
