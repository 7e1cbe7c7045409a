"""Byte-level BPE encoding and decoding of one partition's texts, implemented as DuckDB queries.

Bytes are stored as upper-case hex, because a token need not be valid text.
"""

import base64
import heapq
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# The recursive query scans a word once per merge, so longer words are merged with a heap.
LONG_WORD_BYTES = 128
MAX_REMEMBERED_WORDS = 1_000_000

_WORDS_PER_QUERY = 20_000
_IDS = pa.list_(pa.int32())

# Letters and numbers added after Unicode 16, which tiktoken splits like unassigned characters.
_RECENT_CHARACTER = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_NEVER_ASSIGNED = "\uffff"

# One row per token of each word, with its byte range and the next token. Each iteration finds the
# word's leftmost lowest-rank pair, drops the left row and stores the merged token in the right row.
# A word is final once none of its pairs appear in the merge table.
CONTRACT_WORDS = """
WITH RECURSIVE state(word_no, start, stop, token, following, is_final) AS (
    SELECT word_no, start, start + 1, token, following, false FROM byte_tokens
    UNION ALL
    SELECT
        word_no,
        CASE WHEN state.start = best.stop THEN best.start ELSE state.start END,
        state.stop,
        CASE WHEN state.start = best.stop THEN best.merged ELSE state.token END,
        CASE WHEN state.stop = best.start THEN best.merged ELSE state.following END,
        best.merged IS NULL
    FROM state
    JOIN (
        SELECT
            word_no,
            min(merged) AS merged,
            (min((merged::BIGINT << 16) + start) & 65535)::INTEGER AS start,
            (min((merged::BIGINT << 16) + stop) & 65535)::INTEGER AS stop
        FROM state LEFT JOIN merges USING (token, following)
        WHERE NOT is_final
        GROUP BY word_no
    ) AS best USING (word_no)
    WHERE state.start IS DISTINCT FROM best.start
)
SELECT word_no, token FROM state WHERE is_final ORDER BY word_no, start
"""

DECODE_IDS = """
SELECT row_no, unhex(string_agg(spelling, '' ORDER BY position)) AS bytes, count(*) = count(spelling) AS is_known
FROM positions LEFT JOIN vocabulary USING (token)
GROUP BY row_no
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64-encoded token and its rank, which is also its id."""
    entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: some single bytes have no token."
        )
    return ranks


def build_codec_tables(ranks: dict[bytes, int]) -> dict[str, pa.Table]:
    """Build the ``vocabulary`` table and the ``merges`` table of all token pairs that form another token."""
    merges = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T
    return {
        "vocabulary": pa.table(
            {"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
        ),
        "merges": pa.table(list(columns), ["token", "following", "merged"]),
    }


def _to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, lengths).cumsum(), values)


class Codec:
    """BPE codec for one vocabulary, backed by in-memory, single-threaded DuckDB. Use as a context manager."""

    def __init__(self, tables: dict[str, pa.Table], split_pattern: str):
        self._word = regex.compile(split_pattern)
        self._tokens, self._spellings = (
            tables["vocabulary"][name].combine_chunks() for name in ("token", "bytes")
        )
        self._byte_tokens = self._token_of(
            pa.array([bytes([byte]) for byte in range(256)])
        ).to_numpy()
        self._ranks: dict[bytes, int] = {}
        self._forget()
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.register("given_vocabulary", tables["vocabulary"])
        self._database.register("given_merges", tables["merges"])
        self._database.execute(
            "CREATE TABLE vocabulary AS SELECT token, hex(bytes) AS spelling FROM given_vocabulary"
        )
        self._database.execute("CREATE TABLE merges AS FROM given_merges")

    def __enter__(self) -> "Codec":
        return self

    def __exit__(self, *_) -> None:
        self._database.close()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Word encodings are cached to avoid repeating merges."""
        recent_flags = pc.match_substring_regex(texts, _RECENT_CHARACTER).to_pylist()
        words_per_text = [
            pa.array(self._split(text.as_py(), flag), pa.binary())
            for text, flag in zip(texts, recent_flags)
        ]
        words = pa.concat_arrays(words_per_text).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        word_offsets = np.cumsum([0, *map(len, words_per_text)])
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or null if the list is null or contains an unknown id."""
        tokens = ids.flatten()
        row_no = np.repeat(
            np.arange(len(ids), dtype=np.int32), ids.value_lengths().fill_null(0)
        )
        positions = {
            "row_no": row_no,
            "position": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
        }
        decoded = self._query(DECODE_IDS, "positions", positions)
        decoded = decoded.take(
            pc.index_in(np.arange(len(ids), dtype=np.int32), decoded["row_no"])
        )
        is_known = pc.and_(decoded["is_known"].fill_null(True), ids.is_valid())
        return pc.if_else(
            is_known, decoded["bytes"].cast(pa.binary()).fill_null(b""), None
        ).combine_chunks()

    def _split(self, text: str, has_recent_character: bool) -> list[str]:
        if not has_recent_character:
            return self._word.findall(text)
        masked = regex.sub(_RECENT_CHARACTER, _NEVER_ASSIGNED, text)
        return [
            text[match.start() : match.end()] for match in self._word.finditer(masked)
        ]

    def _query(self, sql: str, name: str, columns: dict) -> pa.Table:
        self._database.register(name, pa.table(columns))
        return self._database.sql(sql).to_arrow_table()

    def _token_of(self, token_bytes: pa.Array) -> pa.Array:
        return self._tokens.take(pc.index_in(token_bytes, self._spellings))

    def _forget(self) -> None:
        """Reset the word cache to the vocabulary. These words encode as one token even if no merge produces them."""
        self._known_words = self._spellings
        self._known_ids = _to_list_array(self._tokens, np.ones(len(self._tokens), int))

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if len(self._known_words) > MAX_REMEMBERED_WORDS:
            self._forget()
        is_requested = pc.is_in(self._known_words, words)
        cached_words = self._known_words.filter(is_requested)
        cached_ids = self._known_ids.filter(is_requested)
        uncached_words = words.filter(pc.invert(pc.is_in(words, cached_words)))
        is_long = pc.greater(pc.binary_length(uncached_words), LONG_WORD_BYTES)
        short_words = uncached_words.filter(pc.invert(is_long))
        long_words = uncached_words.filter(is_long)

        short_ids = [
            self._contract(short_words.slice(i, _WORDS_PER_QUERY))
            for i in range(0, len(short_words), _WORDS_PER_QUERY)
        ]
        long_ids = pa.array(
            [self._contract_long(word.as_py()) for word in long_words], _IDS
        )
        self._known_words = pa.concat_arrays([self._known_words, short_words])
        self._known_ids = pa.concat_arrays([self._known_ids, *short_ids])
        order = pc.index_in(
            words, pa.concat_arrays([cached_words, short_words, long_words])
        )
        return pa.concat_arrays([cached_ids, *short_ids, long_ids]).take(order)

    def _contract(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        ends = lengths.cumsum()
        tokens = self._byte_tokens[np.frombuffer(b"".join(words.to_pylist()), np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[ends - 1] = -1
        word_no = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        start = (np.arange(len(tokens)) - (ends - lengths)[word_no]).astype(np.int32)
        columns = {
            "word_no": word_no,
            "start": start,
            "token": tokens,
            "following": next_tokens,
        }
        merged = self._query(CONTRACT_WORDS, "byte_tokens", columns)
        return _to_list_array(
            merged["token"].combine_chunks(), np.bincount(merged["word_no"])
        )

    def _contract_long(self, word: bytes) -> list[int]:
        """Apply the same merges in the same order as ``CONTRACT_WORDS``, in O(n log n)."""
        ranks = self._ranks = self._ranks or dict(
            zip(self._spellings.to_pylist(), self._tokens.to_pylist())
        )
        # Tokens form a doubly linked list of start offsets. An offset removed by a merge has no successor.
        next_start = [*range(1, len(word) + 1), None]
        prev_start = [None, *range(len(word))]
        merge_heap: list[tuple[int, int, int]] = []

        def push_pair(start: int | None) -> None:
            if (
                start is not None
                and (stop := next_start[next_start[start]])
                and word[start:stop] in ranks
            ):
                heapq.heappush(merge_heap, (ranks[word[start:stop]], start, stop))

        for start in range(len(word)):
            push_pair(start)
        while merge_heap:
            _, start, stop = heapq.heappop(merge_heap)
            middle = next_start[start]
            if middle and next_start[middle] == stop:
                next_start[start], next_start[middle], prev_start[stop] = (
                    stop,
                    None,
                    start,
                )
                push_pair(start)
                push_pair(prev_start[start])
        return [
            ranks[word[start:stop]] for start, stop in enumerate(next_start) if stop
        ]
