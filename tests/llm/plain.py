"""Brute-force reference implementations of the repetition and prefix operators, using no index."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import groupby


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def find_periodic_runs(
    words: Sequence, min_length: int = 24, min_periods: int = 3
) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of every run by trying each period at each position."""
    periods = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        for is_match, group in groupby(
            left == right for left, right in zip(words, words[period:])
        ):
            size = len(list(group))
            if is_match and size + period >= max(min_length, min_periods * period):
                periods.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words: Sequence[str], runs: Sequence[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def remove_duplicate_substrings(
    texts: Sequence[str | None], window: int
) -> list[tuple[int, int, str]]:
    """Remove words in any duplicated window. Return each text's word count, removed word count and remaining text."""
    tokenized_texts = [tuple(split_words(text)) for text in texts]
    counts = Counter(
        words[i : i + window]
        for words in tokenized_texts
        for i in range(len(words) - window + 1)
    )
    results = []
    for words in tokenized_texts:
        keep_mask = [True] * len(words)
        for i in range(len(words) - window + 1):
            if counts[words[i : i + window]] > 1:
                keep_mask[i : i + window] = [False] * window
        results.append(
            (
                len(words),
                keep_mask.count(False),
                " ".join(word for word, keep in zip(words, keep_mask) if keep),
            )
        )
    return results


def build_trie_nodes(
    conversations: Mapping[int, Sequence[tuple[str, str]]],
) -> list[tuple]:
    """Return one tuple per node of the conversation prefix trie.

    Each holds the minimum member ID, the depth, the parent's minimum member ID, the member, child and leaf counts,
    the bytes saved, and the IDs of the conversations that end at the node.
    """
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts, saved_bytes = Counter(), Counter()
    for prefix, ids in members.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not children[prefix]
            saved_bytes[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            )
    return [
        (
            *(ids[0], len(prefix), members[prefix[:-1]][0] if prefix else None),
            *(
                len(ids),
                len(children[prefix]),
                leaf_counts[prefix],
                saved_bytes[prefix],
            ),
            ",".join(
                str(member_id)
                for member_id in ids
                if len(conversations[member_id]) == len(prefix)
            ),
        )
        for prefix, ids in members.items()
    ]
