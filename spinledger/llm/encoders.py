"""Token counting with pretrained tokenizer vocabularies.

Each vocabulary format requires its own library, which is imported lazily.
"""

import base64
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from spinledger.sources.files import Location

# GPT-2 pre-tokenization pattern, with possessive quantifiers where possible to avoid backtracking.
GPT2_SPLIT = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)

TokenCounter = Callable[[str], int]


def token_count(
    spark: SparkSession,
    text: Column | str,
    vocabulary_path: str,
    split_pattern: str = GPT2_SPLIT,
) -> Column:
    """Count the tokens in each text without truncation, returning 0 for null.

    The vocabulary can be a ``.tiktoken`` rank file (which needs a ``split_pattern``), a Hugging
    Face tokenizers ``.json`` file or a SentencePiece ``.model``. It is broadcast, so executors do
    not need access to its path. Special tokens are treated as plain text.
    """
    loaders = {
        "tiktoken": partial(_rank_file_counter, split_pattern=split_pattern),
        "json": _tokenizers_counter,
        "model": _sentencepiece_counter,
    }
    if (loader := loaders.get(vocabulary_path.rpartition(".")[2])) is None:
        raise ValueError(
            f"The name of a vocabulary must end in one of: {', '.join(loaders)}."
        )
    vocabulary = spark.sparkContext.broadcast(
        Location(spark, vocabulary_path).read_bytes()
    )

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_tokens = None
        for texts in batches:
            count_tokens = count_tokens or loader(vocabulary.value)
            yield pa.array(
                [count_tokens(value.as_py() or "") for value in texts], pa.int64()
            )

    return arrow_udf(count, "long")(make_valid_utf8(text))


def _rank_file_counter(vocabulary: bytes, split_pattern: str) -> TokenCounter:
    import regex
    import tiktoken

    entries = (line.split() for line in vocabulary.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    build_encoding = partial(
        tiktoken.Encoding, "ranks", mergeable_ranks=ranks, special_tokens={}
    )
    encoding = build_encoding(pat_str=split_pattern)

    def count_tokens(text: str) -> int:
        try:
            return len(encoding.encode_to_numpy(text, disallowed_special=()))
        except ValueError:
            # tiktoken's pre-tokenizer fails on a million consecutive whitespace characters.
            no_split_encoding = build_encoding(pat_str="(?s).+")
            matches = regex.finditer(split_pattern, text)
            return sum(
                len(no_split_encoding.encode_ordinary(match.group()))
                for match in matches
            )

    return count_tokens


def _tokenizers_counter(vocabulary: bytes) -> TokenCounter:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _sentencepiece_counter(vocabulary: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=vocabulary)
    return lambda text: len(processor.encode(text))
