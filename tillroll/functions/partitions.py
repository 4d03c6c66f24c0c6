"""Text as the name of a partition folder.

Folder names cannot tell an empty text from null.  Such texts get a mark in
front, which readers take off again; all other texts stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "\\"

#: The name that Spark gives the folder of null.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def to_folder_text(name: str) -> Column:
    """The column's texts as folders can hold them; null stays null."""
    text = F.col(name)
    return F.when((text == "") | (text == NULL_FOLDER) | text.startswith(MARK), F.concat(F.lit(MARK), text)).otherwise(text)


def from_folder_text(name: str) -> Column:
    """The texts that :func:`to_folder_text` was given."""
    text = F.col(name)
    return F.when(text.startswith(MARK), F.substring(text, 2, 2**31 - 1)).otherwise(text)
