"""Quote-board pages: extract the text of every div with a given class.

Pages are parsed in Arrow batches with ``mapInArrow``; each page is parsed
once, on the executor that holds it, and the result is one row per block.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from candela.functions import html_blocks
from candela.functions.html_blocks import div_blocks

# Ship the parser with the task so executors need no installed copy of candela.
cloudpickle.register_pickle_by_value(html_blocks)

DEFAULT_CLASS = "stock-class"
BLOCK_FIELDS = [T.StructField("pos", T.IntegerType()), T.StructField("text", T.StringType())]


def extract_html_blocks(pages: DataFrame, class_name: str = DEFAULT_CLASS, keep: list[str] | None = None) -> DataFrame:
    """``page_id, pos, text`` for each matching div; ``pos`` is 1-based per page.

    ``keep`` names further columns of ``pages`` to put on every block.
    """
    carried = ["page_id", *(keep or [])]

    def blocks(batches):
        for batch in batches:
            rows, positions, texts = [], [], []
            for row, html in enumerate(batch.column("html").to_pylist()):
                for pos, text in enumerate(div_blocks(html, class_name), start=1):
                    rows.append(row)
                    positions.append(pos)
                    texts.append(text)
            of_page = [batch.column(c).take(pa.array(rows, pa.int64())) for c in carried]
            yield pa.RecordBatch.from_arrays(
                [*of_page, pa.array(positions, pa.int32()), pa.array(texts, pa.string())],
                names=[*carried, "pos", "text"],
            )

    fields = [*pages.select(*carried).schema.fields, *BLOCK_FIELDS]
    return pages.select(*carried, "html").mapInArrow(blocks, T.StructType(fields)).select(
        "page_id", "pos", "text", *(keep or [])
    )
