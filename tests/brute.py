"""Plain-Python versions of the ordered operators, used as test oracles."""

from collections import defaultdict


def heads_of(versions):
    heads, stored = {}, {}
    for v in versions:
        d = v["data_id"]
        key = (v["version"], v["seq"], v["version_id"])
        if d not in heads or key > heads[d][0]:
            heads[d] = (key, v)
        stored[d] = max(stored.get(d, v["seq"]), v["seq"])
    return {d: h[1] for d, h in heads.items()}, stored


def changes(versions, observations, skip_stored=True, pos="seq", tiebreak=None):
    """Rows (distinct by dataset and order) with prev_checksum, changed and version."""
    heads, stored = heads_of(versions)
    groups = defaultdict(dict)
    for o in observations:
        key = (o[pos], o[tiebreak] if tiebreak else None)
        groups[o["data_id"]].setdefault(key, o)
    out = []
    for d, rows in groups.items():
        head = heads.get(d)
        prev = head["checksum"] if head else None
        number = head["version"] if head else 0
        for key in sorted(rows):
            o = rows[key]
            if skip_stored and d in stored and o[pos] <= stored[d]:
                continue
            changed = o["checksum"] != prev
            if changed:
                number += 1
            out.append({**o, "prev_checksum": prev, "changed": changed, "version": number or None})
            prev = o["checksum"]
    return out
