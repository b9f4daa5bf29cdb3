"""Generate synthetic training data for the secret scanner when no labelled data is available.

No real credentials are needed: positive samples are random strings over common key alphabets.
Negative samples are identifiers built from programming terms and from corpus words, so that the
corpus's languages are not flagged as random.
"""

import random
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from gridload.llm.markov import ALPHABET
from gridload.llm.rows import hash_sample, select_id_and_text
from gridload.llm.tasks import Columns, map_batches
from gridload.scratch import checkpoint

# Alphabets for hexadecimal, base32, base36, base62, and standard and URL-safe base64.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Common words in code identifiers and file paths.
_CODE_WORDS = """
    abstract access account action add address api application array async attribute auth base batch
    block buffer build bytes cache callback change check child class client close code column
    command common component config connection content context controller count create current data
    database date default delete description directory display document download element enable
    engine entry environment error event exception execute export factory field file filter find
    first format frame function generate get global group handler header helper http image import
    index information init input instance interface internal item java job json key label layout
    length level library line link list load local location lock log main manager map max message
    method min model module name network new next node number object offset open option order output
    package page parameter parent parse path point policy position process product project property
    provider public query queue range read record reference register remove request resource
    response result return row run schema search security select server service session set settings
    size source src start state static status storage stream string style support system table
    target task template test text thread time timeout to transaction type update url user util
    validate value version view width window with worker write
""".split()

_CASE_STYLES = (str.lower, str.capitalize, str.upper)
_SEPARATORS = ("", "", "_", "-", "/")
_SAMPLES_PER_TASK = 20_000


def generate_labelled_samples(
    docs: DataFrame,
    sample_docs: int = 1_000,
    n_words: int = 20_000,
    n_samples: int = 80_000,
) -> DataFrame:
    """Generate ``n_samples`` synthetic ``text`` values, half of them labelled ``is_random``.

    Identifiers use the ``n_words`` most frequent words in about ``sample_docs`` documents.
    Documents are sampled by a hash of their id, so the output is deterministic for a given corpus.
    """
    words = (
        _most_common_words(select_id_and_text(docs), sample_docs, n_words)
        or _CODE_WORDS
    )

    def generate_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        seeds = batch["id"].to_pylist()
        labels = [seed % 2 == 1 for seed in seeds]
        rngs = map(random.Random, seeds)
        texts = [
            _random_key(rng) if is_key else _random_identifier(rng, words)
            for rng, is_key in zip(rngs, labels)
        ]
        yield {"text": texts, "is_random": labels}

    sample_ids = docs.sparkSession.range(
        0, n_samples, 1, n_samples // _SAMPLES_PER_TASK + 1
    )
    # Without a checkpoint, training would start a second, long-lived Python worker per core.
    return checkpoint(
        map_batches(sample_ids, generate_batch, "text string, is_random boolean")
    )


def _most_common_words(texts: DataFrame, sample_docs: int, n_words: int) -> list[str]:
    word = explode(regexp_extract_all(lower("text"), lit("[a-z]{2,20}"), 0)).alias(
        "word"
    )
    # Tokens containing digits might be keys, so keep them out of the negative samples.
    cleaned_text = regexp_replace("text", r"(?<!\S)[^\s0-9]*+[0-9]\S*+", "")
    sample = hash_sample(texts, sample_docs).select(cleaned_text.alias("text"))
    counts = sample.select(word).groupBy("word").count()
    return (
        counts.orderBy(desc("count"), "word")
        .limit(n_words)
        .toArrow()["word"]
        .to_pylist()
    )


def _random_key(rng: random.Random) -> str:
    return "".join(rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(16, 48)))


def _random_identifier(rng: random.Random, corpus_words: Sequence[str]) -> str:
    words = rng.choices(rng.choice((corpus_words, _CODE_WORDS)), k=rng.randint(1, 5))
    base_case = rng.choice(_CASE_STYLES)
    parts = [
        (base_case if rng.random() < 0.8 else rng.choice(_CASE_STYLES))(word)
        for word in words
    ]
    if rng.random() < 0.3:
        number = rng.randrange(10 ** rng.choice((1, 2, 4, 8, 16)))
        parts.insert(rng.randint(0, len(parts)), str(number))
    if rng.random() < 0.04:
        filler = rng.choice(ALPHABET) * rng.randint(4, 40)
        parts.append(filler)
    return rng.choice(_SEPARATORS).join(parts)
