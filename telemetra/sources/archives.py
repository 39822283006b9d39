"""ZIP archives as tables: expand uploads into file rows and pack file rows into archives.

Each archive is one row, so expansion is a ``mapInPandas`` over archive rows
(Spark spreads archives over tasks; one archive's entries are processed in one
task) and packing is a grouped ``applyInPandas`` per archive id. UDF bodies are
self-contained so executors need no copy of this package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPANDED_SCHEMA = "archive_id bigint, position int, path string, size bigint, content binary, reason string"
DEFAULT_SIZE_LIMIT = 1 << 30


def expand_entries(archives: DataFrame, size_limit: int = DEFAULT_SIZE_LIMIT, legacy_encoding: str = "euc-kr") -> DataFrame:
    """Every entry of every archive with a ``reason`` (NULL when accepted).

    Names decode as UTF-8 when flagged, else with ``legacy_encoding``. Directory
    entries and ``__MACOSX`` names are skipped; absolute names and names with a
    '..' segment are rejected; an archive that cannot be read completely or
    whose expanded size exceeds ``size_limit`` has all its entries rejected (one
    row with a NULL path when nothing could be listed). A later entry with the
    same name replaces an earlier one.
    """

    def expand(batches):
        import io
        import re
        import zipfile

        import pandas as pd

        def unsafe(name):
            if name.startswith("/") or name.startswith("\\") or re.match(r"^[A-Za-z]:", name):
                return "absolute name"
            if ".." in re.split(r"[/\\]", name):
                return "parent segment in name"
            return None

        def frame(rows):
            return pd.DataFrame(rows, columns=["archive_id", "position", "path", "size", "content", "reason"])

        for pdf in batches:
            for archive_id, content in zip(pdf["archive_id"], pdf["content"]):
                out = []
                try:
                    zf = zipfile.ZipFile(io.BytesIO(bytes(content)), metadata_encoding=legacy_encoding)
                    infos = zf.infolist()
                except Exception as exc:  # unreadable archive: nothing can be listed
                    out.append((archive_id, None, None, None, None, f"unreadable archive: {type(exc).__name__}"))
                    yield frame(out)
                    continue
                entries = {}
                order = []
                failure = None
                total = 0
                for pos, info in enumerate(infos):
                    name = info.filename
                    if name.endswith("/") or name.startswith("__MACOSX"):
                        continue
                    total += info.file_size
                    if total > size_limit:
                        failure = "expanded size over limit"
                        break
                    reason = unsafe(name)
                    data = None
                    if reason is None:
                        try:
                            data = zf.read(info)
                        except Exception as exc:
                            failure = f"unreadable entry: {type(exc).__name__}"
                            break
                    if name in entries:
                        order.remove(name)
                    entries[name] = (pos, data, reason)
                    order.append(name)
                if failure is not None:
                    listed = {i.filename: k for k, i in enumerate(infos) if not i.filename.endswith("/") and not i.filename.startswith("__MACOSX")}
                    out += [(archive_id, k, name, None, None, failure) for name, k in listed.items()] or [(archive_id, None, None, None, None, failure)]
                    yield frame(out)
                    continue
                for name in order:
                    pos, data, reason = entries[name]
                    if reason is None:
                        out.append((archive_id, pos, name, len(data), data, None))
                    else:
                        out.append((archive_id, pos, name, None, None, reason))
                yield frame(out)

    return archives.select("archive_id", "content").mapInPandas(expand, EXPANDED_SCHEMA)


def expand_archives(archives: DataFrame, rejects_path: str | None = None, size_limit: int = DEFAULT_SIZE_LIMIT) -> DataFrame:
    """Accepted file rows ``(archive_id, path, size, content)``; rejects optionally written with reasons.

    Entries are never written to a file system path, so no name can escape a
    destination folder.
    """
    entries = expand_entries(archives, size_limit)
    if rejects_path:
        entries = entries.checkpoint(eager=True)
        entries.where(F.col("reason").isNotNull()).select("archive_id", "path", "reason").write.mode(
            "overwrite"
        ).parquet(rejects_path)
    return entries.where(F.col("reason").isNull()).select("archive_id", "path", "size", "content")


def pack_archives(files: DataFrame) -> DataFrame:
    """One ZIP per archive id holding one entry per file (names as given, UTF-8; no directories)."""

    def pack(pdf):
        import io
        import zipfile

        import pandas as pd

        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as zf:
            for path, content in zip(pdf["path"], pdf["content"]):
                zf.writestr(path, bytes(content) if content is not None else b"")
        return pd.DataFrame({"archive_id": [pdf["archive_id"].iloc[0]], "entries": [len(pdf)], "content": [buf.getvalue()]})

    return files.select("archive_id", "path", "content").groupBy("archive_id").applyInPandas(
        pack, "archive_id bigint, entries int, content binary"
    )
