"""File-system helpers for tables published as new folders, never rewritten in place.

A version counts once Spark has marked its folder complete (``_SUCCESS``), so
readers never see a half-written version and nothing is ever deleted.
"""

from __future__ import annotations


def fs_for(path: str):
    import pyarrow.fs as pafs

    from ..session import is_local_path, local_path

    if is_local_path(path):
        return pafs.LocalFileSystem(), local_path(path)
    return pafs.FileSystem.from_uri(path)


def complete_subfolders(base: str, prefix: str) -> list[str]:
    """Names of the folders below ``base`` that start with ``prefix`` and hold ``_SUCCESS``, sorted."""
    import pyarrow.fs as pafs

    fs, inner = fs_for(base)
    infos = fs.get_file_info(pafs.FileSelector(inner, allow_not_found=True))
    names = []
    for info in infos:
        if info.type == pafs.FileType.Directory and info.base_name.startswith(prefix):
            if fs.get_file_info(f"{info.path}/_SUCCESS").type == pafs.FileType.File:
                names.append(info.base_name)
    return sorted(names)


def folder_exists(path: str) -> bool:
    import pyarrow.fs as pafs

    fs, inner = fs_for(path)
    return fs.get_file_info(inner).type == pafs.FileType.Directory
