"""Object keys of landed files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_parts(key: Column | str) -> dict[str, Column]:
    """File name, extension and stem of an object key.

    name: after the last ``/``; extension: after the name's last ``.``, null
    without one; stem: before the name's **first** ``.``, so ``web.2023.json``
    has stem ``web`` and extension ``json``.
    """
    key = F.col(key) if isinstance(key, str) else key
    name = F.substring_index(key, "/", -1)
    extension = F.when(F.instr(name, ".") > 0, F.substring_index(name, ".", -1))
    stem = F.substring_index(name, ".", 1)
    return {"file_name": name, "extension": extension, "stem": stem}
