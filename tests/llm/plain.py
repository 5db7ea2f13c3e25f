"""Brute-force reference implementations of the corpus operators, and synthetic text generators for testing them."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations, groupby, pairwise

import xxhash

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ly wh".split(),
    "fr": "é eau ou ai que elle ier aux ê ç oi ré vi tre".split(),
    "de": "sch ung ß ä ü ver keit pf tz lich ein ge ö ch".split(),
}
COMMON_WORDS = {
    "en": "the of and a is".split(),
    "fr": "le de la et est".split(),
    "de": "der und die zu ist".split(),
}


def generate_sentence(seed, n_words, lang="en"):
    """Generate one sentence of synthetic words."""
    rng = random.Random(seed)
    rare_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    return (
        " ".join(
            rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.3 else word
            for word in rare_words
        ).capitalize()
        + "."
    )


def replace_words(text, interval, seed=0):
    """Replace one in every `interval` words of the text."""
    return " ".join(
        f"x{seed}y{i}" if (i + seed) % interval == 0 else word
        for i, word in enumerate(text.split())
    )


def simhash(text, shingle_words=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    n_shingles = max(1, len(words) - shingle_words + 1) if words else 0
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + shingle_words]).encode(), seed=42)
        for i in range(n_shingles)
    ]
    bit_columns = zip(*(f"{value.intdigest():064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > n_shingles] for bits in bit_columns), 2
    )


def shingle_set(text, shingle_words):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[i : i + shingle_words])
        for i in range(max(1, len(words) - shingle_words + 1) if words else 0)
    }


def components(values_by_id, are_linked):
    """Map each id to the smallest id in its connected component."""
    groups = {key: {key} for key in values_by_id}
    for a, b in combinations(values_by_id, 2):
        if groups[a] is not groups[b] and are_linked(values_by_id[a], values_by_id[b]):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return {key: min(group) for key, group in groups.items()}


def remove_repeated_spans(texts, width):
    """Yield the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + width] for data in encoded for i in range(len(data) - width + 1)
    )
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if counts[data[i : i + width]] > 1:
                removal_mask[i : i + width] = b"\1" * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        yield [(run[0], run[-1] + 1) for run in runs], bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def spot_signatures(text, config):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    common_words = config.anchors | config.stop_words
    signatures = set()
    gap = 0
    for i, word in enumerate(words):
        gap = 0 if word in common_words or i == 0 else gap + 1
        if word in config.anchors or i == 0 or gap > config.max_gap:
            content_words = [
                next_word
                for next_word in words[i + 1 :]
                if next_word not in common_words
            ]
            signatures.add(
                (
                    word,
                    *content_words[config.distance - 1 :: config.distance][
                        : config.chain_length
                    ],
                )
            )
    return signatures


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def lcs_length(a, b):
    row = [0] * (len(b) + 1)
    for item_a in a:
        prev_row = list(row)
        for j, item_b in enumerate(b):
            row[j + 1] = (
                prev_row[j] + 1 if item_a == item_b else max(row[j], prev_row[j + 1])
            )
    return row[-1]


def repair_report(
    messages, rerole_cost=2, delete_cost=3, insert_cost=2, truncation_cost=1
):
    """Return the six counts, audit and digest for (turn, role, text) triples by building and comparing full audits."""
    messages = sorted(
        messages,
        key=lambda message: (message[0] is not None, message[0] or 0, *message[1:]),
    )
    defects, seen = [], set()
    for _, role, text in messages:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        defects.append(
            "blank"
            if not last_char
            else (
                "duplicate"
                if (role, text) in seen
                else "cut" * (last_char not in ".!?")
            )
        )
        seen.add((role, text))

    # The DP state is the previous role's initial ("^" at the start); `best` maps it to the optimal suffix (cost, audit, lines).
    expected_role = {"^": "user", "s": "user", "a": "user", "u": "assistant"}
    best = {"^": (0, "", ()), "a": (0, "", ())}
    for (_, role, text), defect in [
        ((None, None, None), None),
        *reversed(list(zip(messages, defects))),
    ]:
        next_best, best = best, {} if role is not None else best
        for state in expected_role if role is not None else ():
            choices = [(delete_cost, "D", (), state)]
            if defect in ("", "cut"):
                penalty = truncation_cost * (defect == "cut")
                choices.append(
                    (
                        rerole_cost + penalty,
                        "R",
                        (f"{expected_role[state]}:{text}",),
                        expected_role[state][0],
                    )
                )
                if state + role[:1] in ("^s", "^u", "su", "ua", "au"):
                    choices.append((penalty, "K", (f"{role}:{text}",), role[0]))
            best[state] = min(
                (
                    op_cost + next_best[next_state][0],
                    op + next_best[next_state][1],
                    op_lines + next_best[next_state][2],
                )
                for op_cost, op, op_lines, next_state in choices
            )
        for state in [*expected_role] * 3:
            if suffix := best.get(expected_role[state][0]):
                inserted = (
                    insert_cost + suffix[0],
                    "I" + suffix[1],
                    (f"{expected_role[state]}:", *suffix[2]),
                )
                best[state] = min(best.get(state, inserted), inserted)

    turns, (cost, audit, lines) = {turn for turn, _, _ in messages} - {None}, best["^"]
    n_gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    n_invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
    )
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (
        n_gaps,
        *map(defects.count, ("blank", "duplicate", "cut")),
        n_invalid_transitions,
        cost,
        audit,
        digest,
    )
