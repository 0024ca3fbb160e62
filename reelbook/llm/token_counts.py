"""Count tokens with vectorized BPE merges, without materializing a document's token ids.

The distinct pre-tokens of a batch are concatenated into one array. Each step merges the
lowest-ranked pair of every pre-token at once, and the tokens that remain are counted.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelbook.llm.corpus import map_texts, select_texts
from reelbook.llm.vocabulary import without_truncation_or_padding
from reelbook.llm.workers.merging import count_batches, build_merge_tables


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each document's UTF-8 length (`n_bytes`) and BPE token count (`n_tokens`).

    No tokens are added, and truncation and padding are disabled. A special token in the text
    counts as one token. A null or empty text has zero bytes and tokens. Rows are processed
    independently, with no shuffle.
    """
    # Each worker reuses its own copy of the broadcast, so its word cache persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (without_truncation_or_padding(tokenizer), build_merge_tables(tokenizer), {})
    )
    texts = select_texts(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    return map_texts(
        texts,
        partial(count_batches, broadcast_state),
        "doc_id long, n_bytes long, n_tokens long",
    )
