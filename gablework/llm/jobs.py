"""Jobs that run the operators with production settings on the tables in a data directory.

Each job runs an operator over a full table and summarizes its actual output (texts, token ids or
files) as counts and digests for comparing runs or implementations. Jobs that can be expressed in
SQL are followed by an equivalent DuckDB query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gablework.functions.clock import EXPORT_TIME
from gablework.llm.chat_format import expand_replies, parse_examples
from gablework.llm.chunked_bpe import encode_documents
from gablework.llm.corpus import TEXT_OR_EMPTY, read_corpus
from gablework.llm.encoder import ID_TYPE, resolve_tokenizer_path
from gablework.llm.exact_dedup import mark_exact_copies
from gablework.llm.jaccard_join import find_near_duplicate_groups
from gablework.llm.line_dedup import drop_repeated_lines
from gablework.llm.merkle import write_manifest
from gablework.llm.packing import pack_documents, unpack_pieces
from gablework.llm.quality_rules import assess_quality
from gablework.llm.sharding import write_shards
from gablework.llm.spelling import group_variants, extract_word_occurrences
from gablework.llm.token_files import read_token_documents, write_token_files
from gablework.llm.toxicity import ToxicityModel, score_toxicity
from gablework.llm.toxicity_training import train_toxicity
from gablework.llm.warc import read_records, resolve_revisits, write_archive
from gablework.sources.table import resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
# Hold out a quarter of the documents from training for model evaluation.
IS_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"

_N_TOKENS = f"octet_length(ids) div {ID_TYPE.itemsize} AS n_tokens"


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as kept."""
    return mark_exact_copies(
        read_corpus(spark, data_dir), keep_largest_id=True
    ).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and the remaining text's digest."""
    return drop_repeated_lines(read_corpus(spark, data_dir)).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


REPEATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def shuffled_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16, output: str | None = None
) -> DataFrame:
    """Write the documents to shuffled shards with equal row counts and list their contents."""
    output_dir = resolve_output_folder(spark, output, "shards")
    return write_shards(read_corpus(spark, data_dir), output_dir, n_shards).selectExpr(
        "doc_id",
        f"octet_length({TEXT_OR_EMPTY}) + 1L AS size",
        f"crc32({TEXT_OR_EMPTY}) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard >= 0.75 on five-word shingles)."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences of 2048 byte-level tokens, with end-of-document token id 1."""
    return pack_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=1, capacity=2048
    )


def build_piece_manifest(sequences: DataFrame) -> DataFrame:
    """Return each document piece's position in the sequences, its token ids and their checksum."""
    return unpack_pieces(sequences).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences and return the piece manifest."""
    return build_piece_manifest(
        build_training_sequences(read_corpus(spark, data_dir))
    ).drop("ids")


def token_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write compressed token files, then read them back and summarize each document."""
    output_dir = resolve_output_folder(spark, output, "tokens")
    docs = read_corpus(spark, data_dir)
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), end_id=2
    )
    return read_token_documents(spark, output_dir).selectExpr(
        "doc_id", "start", _N_TOKENS, "crc32(ids) AS ids_crc32"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_corpus(spark, data_dir)
    return encode_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), decode=True
    ).selectExpr(
        "doc_id",
        _N_TOKENS,
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, failed rules and whether it is kept.

    ``base_failed`` flags documents that are too short or repetitive.
    """
    return assess_quality(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repeated_words')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Return digests of each conversation's turns and trainable text, parsed from its examples."""
    transcript_expr = (
        r"concat_ws('', transform(turns, t -> concat(t.role, '\n', t.text, '\n')))"
    )
    return parse_examples(expand_replies(turns, keep_unanswered=True)).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({transcript_expr}, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )


CHAT_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text,
           CASE WHEN conv_id IS NULL THEN row_number() OVER () END AS lone
    FROM conversations),
sized AS (
    SELECT *, row_number() OVER so_far AS place, count(*) OVER (PARTITION BY conv_id, lone) AS last,
           sum(24 + length(url_encode(role)) + length(text)
               + len(regexp_extract_all(text, '<\\*\|'))) OVER so_far AS chars
    FROM turns
    WINDOW so_far AS (PARTITION BY conv_id, lone ORDER BY turn NULLS LAST, role, text
                      ROWS UNBOUNDED PRECEDING)),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY place) AS whole,
           coalesce(string_agg(text, '' ORDER BY place) FILTER (role = 'assistant'), '') AS loss,
           sum(chars) FILTER (role = 'assistant' OR place = last) AS chars
    FROM sized GROUP BY conv_id, lone)
SELECT conv_id, n_turns, sha256(whole) AS turns_sha256, length(loss) AS loss_chars,
       sha256(loss) AS loss_sha256, chars::BIGINT AS formatted_chars
FROM joined
"""


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents and their ``labels``, excluding the held-out set."""
    train_labels = read_corpus(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
    return train_toxicity(read_corpus(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and return each document's toxicity score and toxic span offsets."""
    return score_toxicity(
        read_corpus(spark, data_dir), toxicity_model(spark, data_dir)
    ).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "int(is_toxic) AS predicted",
        "to_json(spans) AS spans",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``pages`` to a WARC archive, then read it back and summarize each record."""
    output_dir = resolve_output_folder(spark, output, "warc")
    write_archive(read_corpus(spark, data_dir, "pages"), output_dir, EXPORT_TIME)
    select_exprs = [
        "* EXCEPT (url, payload)",
        "bigint(length(payload)) AS payload_bytes",
    ]
    return resolve_revisits(
        read_records(spark, output_dir).selectExpr(*select_exprs)
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def verified_copy(
    docs: DataFrame, replica: DataFrame, output: str | None = None
) -> DataFrame:
    """Write a manifest for ``docs`` and verify the rows in ``replica`` against its Merkle root."""
    manifest = write_manifest(
        docs, resolve_output_folder(docs.sparkSession, output, "manifest")
    )
    siblings_expr = (
        "concat_ws('', transform(proof, step -> concat(step.before, step.after)))"
    )
    return manifest.verify(replica).selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        f"sha2({siblings_expr}, 256) AS proof_sha256",
        "folded_root",
        "verified",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word to a more frequent candidate spelling, if there is one.

    Only words with at least five letters and three occurrences are included.
    """
    return group_variants(extract_word_occurrences(read_corpus(spark, data_dir)))


SPELLING_VARIANTS_SQL = """
WITH RECURSIVE words AS (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word,
           count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')) AS run FROM documents)
    GROUP BY word HAVING length(word) >= 5 AND n >= 3),
cuts AS (SELECT *, unnest(generate_series(1, length(word))) AS place FROM words),
rests AS (SELECT *, left(word, place - 1) || substring(word, place + 1) AS rest FROM cuts),
shorter AS (SELECT a.word, b.word AS near FROM rests a JOIN words b ON a.rest = b.word),
pairs AS (
    SELECT a.word, b.word AS near FROM rests a JOIN rests b USING (place, rest)
    WHERE a.word <> b.word
    UNION FROM shorter UNION SELECT near, word FROM shorter),
best AS (
    SELECT pairs.word, count(*) AS n_near, max(n) AS near_n, first(near ORDER BY -n, near) AS near
    FROM pairs JOIN words ON near = words.word GROUP BY pairs.word),
judged AS (
    SELECT word, IF(near_n >= 2 * n, near, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           IF(near_n >= 2 * n, near_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)),
roots AS (
    SELECT word, word AS root FROM judged WHERE form IS NULL
    UNION ALL SELECT judged.word, root FROM judged JOIN roots ON form = roots.word)
SELECT word, form, root, n, n_near, form_n FROM judged JOIN roots USING (word)
"""
