"""Plain-Python views of the landing store, used as test oracles."""


def standing(cat):
    """The landed version that counts for each (data_id, version)."""
    found = {}
    for v in cat.landed_versions.collect():
        key = (v.data_id, v.version)
        if key not in found or v.seq > found[key].seq:
            found[key] = v
    return found


def head_versions(cat):
    """data_id -> its newest version in the history and the landed versions together."""
    heads = {}
    for v in cat.versions.collect() + cat.landed_versions.collect():
        if v.data_id not in heads or (v.version, v.seq) > (heads[v.data_id].version, heads[v.data_id].seq):
            heads[v.data_id] = v
    return heads
