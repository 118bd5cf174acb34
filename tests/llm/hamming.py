"""Pure-Python test helpers for integer fingerprints."""


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def generate_clustered_fingerprints(rng):
    """Generate clusters of signed 64-bit fingerprints from seed values by flipping one to three bits at a time."""
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(500):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    return sorted({value - 2**64 * (value >= 2**63) for value in values})


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components
