"""Expected recording groups of small inputs, worked out on a plain table of (recording, entry) pairs."""

from __future__ import annotations

import hashlib
from collections import defaultdict


def expected_groups(seeds, credits):
    """Membership rows and group names for work seeds and (recording, artist, title) credits.

    Credit groups take their turn in the order of their keys' hashes. If their
    recordings hold one entry between them, all get that; if none, a new one.
    """
    recordings = defaultdict(set)
    for recording, *key in credits:
        text = "\u001f".join(str(part) for part in key if part is not None)
        recordings[hashlib.md5(text.encode()).hexdigest(), text, key[1]].add(recording)
    pairs, renamed = [(recording, work) for recording, work, _, _ in seeds], {}
    for (digest, _, title), own in sorted(recordings.items(), key=lambda group: group[0][:2]):
        held = {entry for recording, entry in pairs if recording in own}
        if len(held) < 2:
            new = "-".join(digest[a:b] for a, b in ((0, 8), (8, 12), (12, 16), (16, 20), (20, 32)))
            renamed[entry := held.pop() if held else new] = title
            pairs = [pair for pair in pairs if pair[0] not in own] + [(recording, entry) for recording in own]
    works = {work: number for _, work, number, _ in seeds if work not in renamed}
    return [(recording, entry, works.get(entry)) for recording, entry in pairs], {w: name for _, w, _, name in seeds} | renamed
