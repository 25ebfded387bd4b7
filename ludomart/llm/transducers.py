"""A byte-pair encoding (BPE) tokenizer compiled into a cascade of two deterministic transducers.

`PreTokenizerTransducer` reads characters and marks the pre-tokens that the tokenizer's regex would
match. `BpeTransducer` reads the bytes of those pre-tokens, and each of its transitions is annotated
with the tokens it emits. Neither backtracks, so processing is vectorized rather than word by word.
"""

import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

from ludomart.llm.tasks import concat_ranges

WINDOW_CHARS = 1 << 18
CACHED_TRANSITIONS = 1 << 21

# Both transducers are in their start state at this boundary, regardless of the preceding input.
PRETOKEN_BOUNDARY = re.compile(r"(?<=\S)[ \n]")

# The two supported pre-tokenization schemes. Byte-level keeps whitespace and attaches a space to
# the next pre-token; word-level lowercases, drops whitespace and splits numbers into digits.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")

# Surrogates never occur in valid text, so they are sentinels for text boundaries and special tokens.
_BOUNDARY_CODE_POINT = 0xD800
_NON_SURROGATE_TEXT = re.compile("[^\ud800-\udfff]+")

# A BPE input symbol is a byte, a byte that ends its pre-token, or a special token.
_ENDS_PIECE = 256
_FIRST_SPECIAL = 512
_SYMBOL_BITS = 10

# The pre-tokenizer's character classes (after two characters of lookahead) and its states.
UNKNOWN, LETTER, DIGIT, OTHER, SPACE, LAST_SPACE, LAST_BLANK, SPECIAL, EDGE = range(9)
SHORT_SUFFIX, LONG_SUFFIX = 9, 10
(
    BETWEEN,
    IN_LETTERS,
    IN_DIGITS,
    IN_OTHERS,
    IN_SPACES,
    AFTER_BLANK,
    ONE_TO_GO,
    TWO_TO_GO,
) = range(8)
_KINDS = range(LONG_SUFFIX + 1)
_STATES = range(TWO_TO_GO + 1)


class PreTokenizerTransducer:
    """A transducer that flags each character that starts a pre-token.

    Each chunk of text defines a map from entry state to exit state. There are few distinct maps,
    so each gets an ID, and composing two of them is a single table lookup.
    """

    def __init__(self, keeps_spaces: bool):
        self.keeps_spaces = keeps_spaces
        transitions = [
            [self._step(state, kind) for state in _STATES] for kind in _KINDS
        ]
        self.opens = np.array(
            [[is_start for _, is_start in row] for row in transitions]
        )
        kind_maps = [tuple(target for target, _ in row) for row in transitions]
        state_maps = [tuple(_STATES)]
        for first in state_maps:
            compositions = {
                tuple(second[state] for state in first) for second in kind_maps
            }
            state_maps.extend(sorted(compositions.difference(state_maps)))
        map_ids = {state_map: i for i, state_map in enumerate(state_maps)}
        self.exits = np.array(state_maps, np.uint16)
        self.map_of_kind = np.array(
            [map_ids[state_map] for state_map in kind_maps], np.uint16
        )
        self.composed = np.array(
            [
                [
                    map_ids[tuple(second[state] for state in first)]
                    for second in state_maps
                ]
                for first in state_maps
            ],
            np.uint16,
        )

    def _step(self, state: int, kind: int) -> tuple[int, bool]:
        if kind in (EDGE, SPECIAL, LAST_SPACE):
            return BETWEEN, True
        if kind == LAST_BLANK:
            return AFTER_BLANK, True
        if kind == SPACE:
            return IN_SPACES, state != IN_SPACES
        if kind == LETTER and state in (ONE_TO_GO, TWO_TO_GO):
            return (BETWEEN if state == ONE_TO_GO else ONE_TO_GO), False
        if kind == DIGIT and not self.keeps_spaces:
            return BETWEEN, True
        run_state = {LETTER: IN_LETTERS, DIGIT: IN_DIGITS}.get(kind, IN_OTHERS)
        if state in (run_state, AFTER_BLANK):
            return run_state, False
        return {SHORT_SUFFIX: ONE_TO_GO, LONG_SUFFIX: TWO_TO_GO}.get(
            kind, run_state
        ), True

    def entry_states(self, map_ids: np.ndarray) -> np.ndarray:
        """Compute each chunk's entry state with a work-efficient parallel prefix scan.

        The up-sweep composes the maps of adjacent chunks into maps of chunks twice as long. The
        down-sweep uses the exit state of each left half as the entry state of the right half.
        """
        if len(map_ids) <= 1:
            return np.full(len(map_ids), BETWEEN, np.uint16)
        padded = np.pad(map_ids, (0, 1)) if len(map_ids) % 2 else map_ids
        left, right = padded[0::2], padded[1::2]
        states = np.empty_like(padded)
        states[0::2] = pair_states = self.entry_states(
            self.composed.take(left * len(self.exits) + right)
        )
        states[1::2] = self.exits.take(left * len(_STATES) + pair_states)
        return states[: len(map_ids)]

    def piece_ends(self, code_points: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that end a pre-token. The last one must be an `EDGE`."""
        kinds = kinds.copy()
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTION_SUFFIXES:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            kinds[matches] = SHORT_SUFFIX if len(suffix) == 1 else LONG_SUFFIX
        if self.keeps_spaces:
            spaces = np.flatnonzero(kinds == SPACE)
            last_spaces = spaces[~np.isin(kinds[spaces + 1], (SPACE, SPECIAL, EDGE))]
            kinds[last_spaces] = np.where(
                code_points[last_spaces] == ord(" "), LAST_BLANK, LAST_SPACE
            )
        states = self.entry_states(self.map_of_kind.take(kinds))
        return np.append(self.opens.take(kinds * len(_STATES) + states)[1:], True)


class BpeTransducer:
    """BPE merging as a subsequential transducer.

    A state is the input that has been read but not yet emitted. A token boundary is final once it
    appears in the segmentation for every possible start of the next token, and the transition that
    finalizes it emits the tokens before it. The full transducer is huge and a corpus visits little
    of it, so transitions are compiled lazily and cached in a hash table that is cleared when full.
    """

    _FEW_PIECES = 16
    _SCATTER = 0x61C88647

    def __init__(
        self, token_ids: dict[str, int], ranks: dict[tuple[str, str], int], marked: bool
    ):
        self.token_ids = token_ids
        self.ranks = ranks
        self.marks_ends = marked
        self.prefixes = {
            token[:end] for token in token_ids for end in range(len(token))
        }
        self._empty(CACHED_TRANSITIONS)

    def _empty(self, capacity: int) -> None:
        self.slots = np.zeros(2 << (capacity - 1).bit_length(), np.int32)
        self.keys, self.targets = np.zeros(capacity, np.int64), np.zeros(
            capacity, np.int64
        )
        self.counts, self.firsts = np.zeros(capacity, np.uint16), np.zeros(
            capacity, np.int32
        )
        self.keys[0], self.size = -1, 1
        self.emitted = array("I")
        # Each state stores its pending input and, for each possible start of the next token, a
        # bitmask of the token boundaries up to that position.
        self.pending, self.options, self.states = [""], [(1,)], {"": 0}

    def _merge(self, symbols: str) -> list[str]:
        tokens = list(symbols)
        get_rank = self.ranks.get
        no_merge = sys.maxsize
        ranks = [get_rank(pair, no_merge) for pair in pairwise(symbols)]
        while ranks and (min_rank := min(ranks)) != no_merge:
            i = ranks.index(min_rank)
            tokens[i] += tokens.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank((tokens[i - 1], tokens[i]), no_merge)
            if i < len(ranks):
                ranks[i] = get_rank((tokens[i], tokens[i + 1]), no_merge)
        return tokens

    def _compile(self, state: int, symbol: int) -> tuple[int, list[str]]:
        """Compute a transition's target state and the tokens it emits."""
        if symbol >= _ENDS_PIECE:
            strip_end_flag = symbol < _FIRST_SPECIAL and not self.marks_ends
            return 0, self._merge(
                self.pending[state] + chr(symbol - _ENDS_PIECE * strip_end_flag)
            )
        buffer = self.pending[state] + chr(symbol)
        tokens = self._merge(buffer)
        final_mask = boundary_mask = sum(
            [1 << end for end in accumulate(map(len, tokens))], 1
        )
        candidates = [boundary_mask]
        for candidate in self.options[state]:
            if buffer[candidate.bit_length() - 1 :] in self.prefixes:
                candidates.append(candidate)
                final_mask &= candidate
        emitted_length = final_mask.bit_length() - 1
        remainder = buffer[emitted_length:]
        target = self.states.setdefault(remainder, len(self.pending))
        if target == len(self.pending):
            self.pending.append(remainder)
            self.options.append(
                tuple([candidate >> emitted_length for candidate in candidates])
            )
        return target, tokens[: final_mask.bit_count() - 1]

    def _transition(self, key: int) -> int:
        mask = len(self.slots) - 1
        slot = (key * self._SCATTER >> 20) & mask
        while transition_id := self.slots.item(slot):
            if self.keys.item(transition_id) == key:
                return transition_id
            slot = (slot + 1) & mask
        target, tokens = self._compile(*divmod(key, 1 << _SYMBOL_BITS))
        self.slots[slot] = new_id = self.size
        self.keys[new_id], self.targets[new_id] = key, target << _SYMBOL_BITS
        self.counts[new_id], self.firsts[new_id] = len(tokens), len(self.emitted)
        self.emitted.extend(map(self.token_ids.__getitem__, tokens))
        self.size += 1
        return new_id

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        mask = len(self.slots) - 1
        slots = (keys * self._SCATTER >> 20) & mask
        transition_ids = self.slots.take(slots)
        probing = misses = np.flatnonzero(self.keys.take(transition_ids) != keys)
        while len(probing := probing[transition_ids[probing] != 0]):
            slots[probing] = (slots[probing] + 1) & mask
            transition_ids[probing] = self.slots[slots[probing]]
            probing = probing[self.keys[transition_ids[probing]] != keys[probing]]
        misses = misses[transition_ids[misses] == 0]
        transition_ids[misses] = [
            self._transition(key) for key in keys[misses].tolist()
        ]
        return transition_ids

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """Return the ID of the transition taken at each symbol.

        Every pre-token ends back in the start state, so all pre-tokens advance in lockstep. The
        last few, which may be very long, are cheaper to finish sequentially.
        """
        if self.size + len(symbols) > len(self.keys):
            self._empty(max(CACHED_TRANSITIONS, len(symbols) + 1))
        transition_ids = np.empty(len(symbols), np.int32)
        positions = np.append(0, np.flatnonzero(symbols >= _ENDS_PIECE) + 1)[:-1]
        states = np.zeros(len(positions), np.int64)
        while len(positions) > self._FEW_PIECES:
            current_symbols = symbols.take(positions)
            transition_ids[positions] = step_ids = self._transitions(
                states | current_symbols
            )
            active = np.flatnonzero(current_symbols < _ENDS_PIECE)
            positions = positions.take(active) + 1
            states = self.targets.take(step_ids.take(active))
        for start, state in zip(positions.tolist(), states.tolist()):
            for position, symbol in enumerate(memoryview(symbols)[start:], start):
                transition_ids[position] = step_ids = self._transition(state | symbol)
                state = self.targets.item(step_ids)
                if symbol >= _ENDS_PIECE:
                    break
        return transition_ids

    def output(self, transition_ids: np.ndarray) -> np.ndarray:
        """Return the token IDs emitted by the transitions, which must come from the latest run."""
        emitting_ids = transition_ids[self.counts.take(transition_ids) != 0]
        positions = concat_ranges(
            self.firsts.take(emitting_ids), self.counts.take(emitting_ids)
        )
        return np.frombuffer(self.emitted, np.uint32).take(positions)


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points to bytes. Non-printable bytes are stored as U+0100 onwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)).difference(printable))
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, 0x100))


def keeps_spaces(spec: dict) -> bool:
    """Return whether the tokenizer keeps whitespace, or raise if it cannot be compiled exactly."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
        "byte_fallback",
    )
    unsupported_flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    if (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
        and len(spec["added_tokens"]) <= (1 << _SYMBOL_BITS) - _FIRST_SPECIAL
    ):
        if not spec["normalizer"] and _BYTE_LEVEL.items() <= pre_tokenizer.items():
            return True
        match spec["normalizer"], pre_tokenizer.get("pretokenizers"):
            case {"normalizers": steps}, [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ] if (steps, pattern) == (_WORD_NORMALIZERS, _WORD_PATTERN):
                return False
    raise ValueError(
        "Only byte-level and lower-cased word-level byte-pair tokenizers compile"
    )


class CompiledTokenizer:
    """Produces the same IDs as `tokenizers` for the same file, without adding special tokens."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.splitter = PreTokenizerTransducer(keeps_spaces(spec))
        self.folds = not self.splitter.keeps_spaces
        model = spec["model"]
        unicode_to_byte = _build_unicode_to_byte_map()
        suffix = model.get("end_of_word_suffix")

        def to_symbols(token: str) -> str:
            if suffix and token.endswith(suffix):
                stem = token.removesuffix(suffix).translate(unicode_to_byte)
                return stem[:-1] + chr(ord(stem[-1]) + _ENDS_PIECE)
            return token.translate(unicode_to_byte)

        token_symbols = {token: to_symbols(token) for token in model["vocab"]}
        token_ids = {
            token_symbols[token]: token_id for token, token_id in model["vocab"].items()
        }
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        ranks = {
            (token_symbols[left], token_symbols[right]): i
            for i, (left, right) in enumerate(merges)
        }
        self.markers = {}
        for i, token in enumerate(spec["added_tokens"]):
            token_ids[chr(_FIRST_SPECIAL + i)] = token["id"]
            self.markers[token["content"]] = chr(_BOUNDARY_CODE_POINT + 1 + i)
        longest_first = sorted(self.markers, key=len, reverse=True)
        self.specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self.merger = BpeTransducer(token_ids, ranks, marked=bool(suffix))
        self.kinds = np.full(sys.maxunicode + 1, UNKNOWN, np.uint8)
        (
            self.kinds[_BOUNDARY_CODE_POINT],
            self.kinds[_BOUNDARY_CODE_POINT + 1 : 0xE000],
        ) = (EDGE, SPECIAL)
        self.folded = np.zeros(sys.maxunicode + 1, "<u4")

    def _learn(self, code_points: np.ndarray) -> None:
        """Classify unseen characters with `tokenizers`, as its Unicode tables differ from Python's."""
        patterns = {LETTER: r"\p{L}", DIGIT: r"\p{N}", SPACE: r"\s"}
        matchers = {
            kind: pre_tokenizers.Split(Regex(pattern), "removed")
            for kind, pattern in patterns.items()
        }
        normalize_case = normalizers.Lowercase().normalize_str if self.folds else str
        for code_point in np.unique(code_points).tolist():
            char = normalize_case(chr(code_point))
            matching_kinds = (
                kind
                for kind, matcher in matchers.items()
                if not matcher.pre_tokenize_str(char)
            )
            self.folded[code_point], self.kinds[code_point] = ord(char), next(
                matching_kinds, OTHER
            )

    @staticmethod
    def _composed(match: re.Match) -> str:
        text = match[0]
        is_nfc = unicodedata.is_normalized("NFC", text)
        return text if is_nfc else normalizers.NFC().normalize_str(text)

    def _symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the BPE input symbols for `texts` and the end offset of each text."""
        joined = chr(_BOUNDARY_CODE_POINT).join([*texts, ""])
        joined = self.specials.sub(lambda match: self.markers[match[0]], joined)
        if self.folds:
            if not unicodedata.is_normalized("NFC", joined):
                joined = _NON_SURROGATE_TEXT.sub(self._composed, joined)
            # U+0130 is the only uppercase letter that lowercases to two characters.
            joined = joined.replace("İ", "i\u0307")
        raw_code_points = np.frombuffer(
            joined.encode("utf-32-le", "surrogatepass"), "<u4"
        ).astype(np.intp)
        if not (kinds := self.kinds.take(raw_code_points)).all():
            self._learn(raw_code_points[kinds == UNKNOWN])
            kinds = self.kinds.take(raw_code_points)
        code_points = self.folded.take(raw_code_points)
        flags = self.splitter.piece_ends(code_points, kinds) * np.uint16(_ENDS_PIECE)
        special_indices = np.flatnonzero(kinds == SPECIAL)
        flags[special_indices] = (
            raw_code_points[special_indices]
            - (_BOUNDARY_CODE_POINT + 1)
            + _FIRST_SPECIAL
        )

        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        # A multi-byte character carries its flag on its last byte.
        non_final_bytes = np.flatnonzero(utf8_bytes & 0xC0 == 0x80) - 1
        char_indices = non_final_bytes - np.arange(len(non_final_bytes))
        symbols = utf8_bytes + np.insert(flags, char_indices, 0)
        kinds = np.insert(kinds, char_indices, kinds[char_indices])
        is_boundary = kinds == EDGE
        output_indices = np.flatnonzero(
            ~(is_boundary | (kinds == SPACE)) if self.folds else ~is_boundary
        )
        return symbols.take(output_indices), np.searchsorted(
            output_indices, np.flatnonzero(is_boundary)
        )

    def _runs(self, texts: Sequence[str], counts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each batch's transition IDs and accumulate per-text token counts in `counts`."""
        for text_indices, batch in _batch_texts(texts):
            symbols, end_offsets = self._symbols(batch)
            transition_ids = self.merger.run(symbols)
            cumulative_counts = np.append(
                0, np.cumsum(self.merger.counts.take(transition_ids), dtype=np.int64)
            )
            np.add.at(
                counts, text_indices, np.diff(cumulative_counts[end_offsets], prepend=0)
            )
            yield transition_ids

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Count the tokens in each text without materializing them."""
        counts = np.zeros(len(texts), np.int64)
        for _ in self._runs(texts, counts):
            pass
        return counts

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token IDs of each text."""
        counts = np.zeros(len(texts), np.int64)
        token_ids = [
            self.merger.output(transition_ids)
            for transition_ids in self._runs(texts, counts)
        ]
        return (
            np.split(np.concatenate(token_ids), np.cumsum(counts)[:-1])
            if token_ids
            else []
        )


def _batch_texts(texts: Sequence[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Batch short texts and split long ones at pre-token boundaries to keep the arrays small."""
    text_indices = []
    batch = []
    remaining_chars = WINDOW_CHARS
    for i, text in enumerate(texts):
        start = 0
        while boundary := PRETOKEN_BOUNDARY.search(text, start + remaining_chars):
            yield [*text_indices, i], [*batch, text[start : boundary.start()]]
            text_indices = []
            batch = []
            remaining_chars = WINDOW_CHARS
            start = boundary.start()
        text_indices.append(i)
        batch.append(text[start:])
        remaining_chars -= len(text) - start + 1
        if remaining_chars <= 0 or i == len(texts) - 1:
            yield text_indices, batch
            text_indices = []
            batch = []
            remaining_chars = WINDOW_CHARS


@lru_cache(maxsize=1)
def compiled(definition: str) -> CompiledTokenizer:
    """Compile a tokenizer from its JSON definition. Each worker caches the result across tasks."""
    return CompiledTokenizer(definition)
