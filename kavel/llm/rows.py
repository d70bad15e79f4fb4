"""Removal of chosen rows from a table of long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavel.session import materialize

#: Ids that are sent to every task, at most: some 16 MB of them. More are joined by a shuffle.
SENT_IDS = 1_000_000


def _with_ids(docs: DataFrame, ids: DataFrame, id_column: str, how: str) -> DataFrame:
    """The texts stay where they are as long as the ids are few enough to be sent to them."""
    ids = materialize(ids.toDF("__chosen"), "chosen-ids")
    if ids.count() <= SENT_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, docs[id_column] == ids["__chosen"], how)


def drop_ids(docs: DataFrame, dropped: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in the one-column table ``dropped``."""
    return _with_ids(docs, dropped, id_column, "left_anti")


def only_ids(docs: DataFrame, chosen: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is in the one-column table ``chosen``."""
    return _with_ids(docs, chosen, id_column, "left_semi")
