"""Extract the main text of web pages by classifying their blocks (Kohlschütter et al., 2010).

Python only parses each page into a flat list of blocks. Spark adds the word counts and link
densities of neighbouring blocks, evaluates a decision tree as a single column expression, and
concatenates the blocks classified as content.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    explode,
    get,
    length,
    lit,
    split,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from embergrid.llm import example_pages
from embergrid.llm.batches import counts_to_offsets, list_array, sliced_udf
from embergrid.llm.decision_tree import Tree, fit_tree, predict
from embergrid.llm.frames import null_to_empty, pack_rows, unpack_rows
from embergrid.llm.html_blocks import extract_blocks
from embergrid.sources.scratch import create_local_dataframe

MAX_TRAINING_BLOCKS = 100_000

_BLOCK_SCHEMA = (
    "struct<text: string, words: int, link_density: double, standing: int, "
    "is_heading: boolean, is_paragraph: boolean, in_header: boolean, company: double>"
)
_STRUCTURAL_FEATURES = (
    "standing",
    "is_heading",
    "is_paragraph",
    "in_header",
    "company",
)
_TEXT_FEATURES = ("link_density", "words")


def fit_block_classifier(
    labelled_pages: DataFrame, max_blocks: int = MAX_TRAINING_BLOCKS
) -> Tree:
    """Fit a block classifier on pages with ``html`` and ``main_text`` (one block per line).

    Samples at most ``max_blocks`` blocks by hash. If there are no training blocks, the classifier
    rejects every block.
    """
    pages = labelled_pages.select(
        _parse_blocks("html").alias("blocks"),
        split(null_to_empty("main_text"), "\n").alias("wanted"),
    )

    def build_example(block: Column, index: Column) -> Column:
        label = array_contains("wanted", block["text"]).cast("double")
        return array(label, *_block_features(block, index))

    examples = pages.select(
        explode(transform("blocks", build_example)).alias("example")
    )
    sample = (
        examples.orderBy(xxhash64("example")).limit(max_blocks).toArrow()["example"]
    )
    if not len(sample):
        return False
    training_data = np.stack(sample.to_numpy())
    return fit_tree(training_data[:, 1:], training_data[:, 0] == 1)


def default_block_classifier(spark: SparkSession) -> Tree:
    """Fit a block classifier on the built-in example pages."""
    pages = create_local_dataframe(
        spark, example_pages.generate_example_pages(), example_pages.SCHEMA
    )
    return fit_block_classifier(pages)


def extract_main_text(pages: DataFrame, classifier: Tree) -> DataFrame:
    """Add the main ``text`` (one block per line) and its ``n_chars`` to rows with ``html``.

    Character references are decoded and whitespace within a block is collapsed to one space. Null,
    empty and boilerplate-only pages yield an empty string. Parsing of malformed HTML is best-effort.
    """
    content_blocks = F.filter(
        "blocks",
        lambda block, index: predict(classifier, _block_features(block, index)),
    )
    rows = pack_rows(pages, blocks=_parse_blocks("html"))
    rows = rows.withColumn("text", array_join(content_blocks["text"], "\n"))
    return unpack_rows(rows, text=col("text"), n_chars=length("text").cast("long"))


def _block_features(block: Column, index: Column) -> list[Column]:
    """Return features for a block, then its previous and next blocks (0 where there is none)."""
    context = [block, get("blocks", index - 1), get("blocks", index + 1)]
    values = [block[name] for name in _STRUCTURAL_FEATURES] + [
        b[name] for b in context for name in _TEXT_FEATURES
    ]
    return [coalesce(value.cast("double"), lit(0.0)) for value in values]


def _parse_blocks(html_col: str) -> Column:
    block_type = to_arrow_type(DataType.fromDDL(_BLOCK_SCHEMA))

    def parse_pages(pages: pa.Array) -> pa.Array:
        blocks = [extract_blocks(page) for page in pages.to_pylist()]
        flat_blocks = pa.array(list(chain.from_iterable(blocks)), block_type)
        return list_array(
            flat_blocks, counts_to_offsets([len(page_blocks) for page_blocks in blocks])
        )

    return sliced_udf(parse_pages, f"array<{_BLOCK_SCHEMA}>")(html_col)
