"""Atomically replace stored tables and exports, so that readers see all previous versions intact after any failure.

Spark's overwrite mode deletes before it writes. This module instead writes all new tables to a staging folder, then
archives each existing table and moves its replacement into place. Until the last move completes, a journal redirects
readers to the previous versions, so they never see an inconsistent mix of old and new tables. If the job is killed
mid-swap, the next replacement of any of those tables first rolls back the whole swap. Like Spark's file commit
protocol, this relies on atomic file system renames.

Previous versions are kept under ``_replaced`` so that a bad delivery can be rolled back; see ``list_replaced_tables``.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from fleetplace.sources.files import Folder, TemporaryFolder

_DRAFT = "_draft"
_JOURNAL = ".journal"
_REPLACED = "_replaced"


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging folder path. On success, its contents replace the entries with the same names in ``folder``."""
    target = Folder(spark, folder)
    staging = TemporaryFolder(spark, folder, _DRAFT)

    def get_next_version(name: str) -> int:
        return (
            max(map(int, _history_folder(spark, folder, name).names()), default=0) + 1
            if target.contains(name)
            else 0
        )

    try:
        yield staging.path
        staged_names = staging.names()
        for interrupted_swap in _Swap.unfinished(target):
            if interrupted_swap.versions.keys() & staged_names:
                interrupted_swap.undo()
        _Swap(
            target,
            staging.name,
            {name: get_next_version(name) for name in staged_names},
        ).run()
    finally:
        staging.remove()


def replace_path(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> str:
    """Call ``write`` with a staging path, atomically replace ``name`` with the output, and return the final path."""
    with replacing(spark, folder) as staging_dir:
        write(f"{staging_dir}/{name}")
    return f"{folder}/{name}"


def resolve_current_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the read path for ``name``: its usual path, or its archive path if an unfinished swap has moved it."""
    swaps = (
        swap
        for swap in _Swap.unfinished(Folder(spark, folder))
        if name in swap.versions
    )
    return f"{folder}/{next((swap.earlier(name) for swap in swaps), name)}"


def list_replaced_tables(spark: SparkSession, folder: str) -> list[str]:
    """List the paths of archived table versions that readers are no longer redirected to, for a retention job."""
    paths = []
    for name in Folder(spark, f"{folder}/{_REPLACED}").names():
        history, current_path = _history_folder(
            spark, folder, name
        ), resolve_current_path(spark, folder, name)
        paths += [
            path
            for version in history.names()
            if (path := f"{history.path}/{version}") != current_path
        ]
    return paths


@dataclass(frozen=True)
class _Swap:
    """A journaled swap of the tables in the staging folder ``draft`` into ``target``.

    ``versions`` maps each name to the version its existing table is archived under, or 0 if there is none.
    """

    target: Folder
    draft: str
    versions: dict[str, int]

    @classmethod
    def unfinished(cls, target: Folder) -> list["_Swap"]:
        swaps = []
        for journal in target.names(f"{_DRAFT}-*{_JOURNAL}"):
            try:
                swaps.append(
                    cls(
                        target,
                        journal.removesuffix(_JOURNAL),
                        target.read_json(journal),
                    )
                )
            except Py4JJavaError:
                # If the journal disappeared after it was listed, its swap has just finished.
                if target.contains(journal):
                    raise
        return swaps

    def run(self) -> None:
        self.target.write_json(self._idle_journal, self.versions)
        self.target.move(self._idle_journal, self._journal)
        try:
            for name, version in self.versions.items():
                if version:
                    self.target.move(name, self._aside(name))
                self.target.move(f"{self.draft}/{name}", name)
            self.target.move(self._journal, self._idle_journal)
        except BaseException:
            self.undo()
            raise

    def undo(self) -> None:
        """Roll back the moves made so far. Safe to retry if interrupted at any point."""
        for name, version in self.versions.items():
            if self.earlier(name) != name:
                if self.target.contains(name):
                    self.target.move(name, f"{self.draft}/{name}")
                if version:
                    self.target.move(self._aside(name), name)
        self.target.move(self._journal, self._idle_journal)

    def earlier(self, name: str) -> str:
        """Return the current relative path of the pre-swap table. The path does not exist if the table is new."""
        return (
            name
            if self.versions[name] and not self.target.contains(self._aside(name))
            else self._aside(name)
        )

    def _aside(self, name: str) -> str:
        return f"{_REPLACED}/{name}/{self.versions[name]:08d}"

    @property
    def _journal(self) -> str:
        return f"{self.draft}{_JOURNAL}"

    @property
    def _idle_journal(self) -> str:
        return f"{self.draft}/{self._journal}"


def _history_folder(spark: SparkSession, folder: str, name: str) -> Folder:
    return Folder(spark, f"{folder}/{_REPLACED}/{name}")
