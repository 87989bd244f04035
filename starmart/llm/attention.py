"""A small causal self-attention model over subword ids, in numpy.

Ids fall into classes by frequency: each common id is a class of its own, and rarer ones share
classes of about equal weight.  Attention predicts the next id's class from the ids before it; inside
a class, smoothed counts decide.  Classes lie in equal groups, and a class's probability is its group's
times its own within the group.  So probabilities add up to one over the whole vocabulary at the price
of two small softmaxes.

A text is scored in windows that overlap: each predicts ``BLOCK`` ids and sees ``HISTORY`` ids before
them as well, so every id is scored once, with some context at least.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GROUPS, MEMBERS = 32, 32  # groups of classes, and classes in each
CLASSES, SHARED = GROUPS * MEMBERS, 124  # classes in all, and those that hold several ids
BLOCK, HISTORY, SIZE = 32, 16, 24
BEGIN, PAD = CLASSES, CLASSES + 1
SHAPES = (
    (CLASSES + 2, SIZE), (HISTORY + BLOCK, SIZE), (SIZE, SIZE), (SIZE, SIZE), (SIZE, SIZE),
    (SIZE, GROUPS), (GROUPS,), (GROUPS, SIZE, MEMBERS), (GROUPS, MEMBERS),
)
#: Which inputs each target may look at.
_EARLIER = (np.arange(HISTORY + BLOCK)[None, :] <= HISTORY + np.arange(BLOCK)[:, None]).astype(np.float32)
_TOGETHER = 128  # windows attended to at once, so that their attention stays in the processor's cache


@dataclass
class Vocabulary:
    """Each id's class, and the natural logarithm of its probability inside the class."""

    classes: np.ndarray
    inside: np.ndarray

    @staticmethod
    def of(counts: np.ndarray) -> Vocabulary:
        order = np.argsort(-counts, kind="stable")
        classes = np.empty(len(counts), np.int64)
        alone = CLASSES - SHARED
        classes[order[:alone]] = np.arange(alone)
        rest = np.cumsum(counts[order[alone:]] + 1.0)
        classes[order[alone:]] = alone + np.minimum(SHARED - 1, (SHARED * rest / rest[-1]).astype(np.int64))
        smoothed = counts + 1.0
        totals = np.bincount(classes, smoothed, CLASSES)
        return Vocabulary(classes, np.log(smoothed / totals[classes]))


def start(counts: np.ndarray, vocabulary: Vocabulary, seed: int = 5) -> np.ndarray:
    """First parameters, flat.  The output starts from the classes' overall frequencies."""
    rng = np.random.default_rng(seed)
    parts = [rng.normal(0, 0.2, shape) for shape in SHAPES]
    shares = np.bincount(vocabulary.classes, counts + 1.0, CLASSES) + 1e-4  # a small vocabulary leaves classes empty
    shares = shares.reshape(GROUPS, MEMBERS) / shares.sum()
    parts[6], parts[8] = np.log(shares.sum(axis=1)), np.log(shares / shares.sum(axis=1, keepdims=True))
    return np.concatenate([p.ravel() for p in parts]).astype(np.float32)


def unpack(flat: np.ndarray) -> list[np.ndarray]:
    ends = np.cumsum([int(np.prod(s)) for s in SHAPES])
    return [part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), SHAPES)]


def cut_windows(classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets and the targets' places for all texts; ``first`` borders the texts.

    A target outside its text has place -1.
    """
    lengths = np.diff(first)
    blocks = -(-lengths // BLOCK)
    text = np.repeat(np.arange(len(lengths)), blocks)
    number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    at = (first[text] + number * BLOCK)[:, None] + np.arange(-HISTORY, BLOCK)[None, :]
    valid = (at >= first[text][:, None]) & (at < first[text + 1][:, None])
    before = np.full(len(classes) + 1, BEGIN, np.int64)
    before[1:] = classes
    before[first[:-1]] = BEGIN
    inputs = np.where(valid, before[np.where(valid, at, 0)], PAD)
    places = np.where(valid, at, -1)[:, HISTORY:]
    return inputs.astype(np.uint16), np.where(places >= 0, classes[places], 0).astype(np.uint16), places


def _products(weights: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Inputs are few classes at few places, so their products with the weights are computed once and looked up."""
    embed, position, wq, wk, wv = weights[:5]
    own = np.concatenate([np.eye(SIZE, dtype=np.float32), wq / np.float32(np.sqrt(SIZE))], axis=1)
    return [(embed @ own, (position @ own)[HISTORY:]), (embed @ wk, position @ wk), (embed @ wv, position @ wv)]


def _attend(products: list[tuple[np.ndarray, np.ndarray]], inputs: np.ndarray) -> tuple:
    """Each target's state, from the ids before it, and what the gradient needs."""
    own, k, v = (np.take(of_class, at, axis=0) for (of_class, _), at in zip(products, (inputs[:, HISTORY:], inputs, inputs)))
    for looked_up, (_, of_place) in zip((own, k, v), products):
        looked_up += of_place
    x, q = np.split(own, 2, axis=2)
    real = (inputs != PAD)[:, :, None].astype(np.float32)
    v *= real
    attention = q @ k.transpose(0, 2, 1)
    np.clip(attention, -60, 60, out=attention)  # so that exponentials and their sums stay finite
    np.exp(attention, out=attention)
    attention *= _EARLIER
    total = attention @ real
    return np.tanh(x + attention @ v / total), q, k, v, attention, total


def _exponentials(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials and their sums.  States lie between -1 and 1, so logits stay small enough as they are."""
    raised = np.exp(logits)
    return raised, raised @ np.ones(logits.shape[1], np.float32)


def _classify(weights: list[np.ndarray], state: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logits of all groups, and of the members of each target's ``group``, which ascends."""
    groups, group_bias, members, member_bias = weights[5:]
    inner = np.concatenate([state[part] @ members[g] + member_bias[g] for g, part in _parts(group)])
    return state @ groups + group_bias, inner


def _parts(group: np.ndarray) -> list[tuple[int, slice]]:
    cuts = np.searchsorted(group, np.arange(GROUPS + 1)).tolist()
    return [(g, slice(a, b)) for g, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def target_scores(weights: list[np.ndarray], inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The log probability of each target's class."""
    order = np.argsort(targets.ravel(), kind="stable")
    group, member = np.divmod(targets.ravel()[order], MEMBERS)
    products = _products(weights)
    state = np.concatenate([_attend(products, inputs[a : a + _TOGETHER])[0] for a in range(0, len(inputs), _TOGETHER)])
    outer, inner = _classify(weights, _flat(state)[order], group)
    at, result = np.arange(len(order)), np.empty(targets.size, outer.dtype)
    result[order] = outer[at, group] + inner[at, member] - np.log(_exponentials(outer)[1]) - np.log(_exponentials(inner)[1])
    return result.reshape(targets.shape)


def _flat(a: np.ndarray) -> np.ndarray:
    return a.reshape(-1, a.shape[2])


def gradient(weights: list[np.ndarray], inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Flat gradient of the mean log loss over all targets inside their texts."""
    embed, position, wq, wk, wv, groups, _, members, _ = weights
    scale = np.float32(np.sqrt(SIZE))
    x = embed[inputs] + position
    state, q, k, v, attention, total = _attend(_products(weights), inputs)
    attention *= (inputs != PAD)[:, None, :]
    attention /= total
    real = inputs[:, HISTORY:] != PAD
    order = np.argsort(targets.ravel(), kind="stable")
    group, member = np.divmod(targets.ravel()[order], MEMBERS)
    sorted_state, at = _flat(state)[order], np.arange(len(order))
    outer, inner = (raised / total[:, None] for raised, total in map(_exponentials, _classify(weights, sorted_state, group)))
    outer[at, group] -= 1
    inner[at, member] -= 1
    share = (real.ravel()[order] / np.float32(max(1, real.sum())))[:, None].astype(np.float32)
    outer *= share
    inner *= share
    parts = _parts(group)
    d_sorted = outer @ groups.T + np.concatenate([inner[part] @ members[g].T for g, part in parts])
    d_state = np.empty_like(d_sorted)
    d_state[order] = d_sorted
    back = d_state.reshape(state.shape) * (1 - state**2)
    d_attention = back @ v.transpose(0, 2, 1)
    d_scores = attention * (d_attention - np.einsum("bij,bij->bi", d_attention, attention)[:, :, None])
    dq, dk, dv = d_scores @ k / scale, d_scores.transpose(0, 2, 1) @ q, attention.transpose(0, 2, 1) @ back
    dx = dk @ wk.T + dv @ wv.T
    dx[:, HISTORY:] += dq @ wq.T + back
    d_embed = np.zeros((CLASSES + 2, SIZE), np.float32)
    by_class = np.argsort(inputs.ravel(), kind="stable")
    present, begins = np.unique(inputs.ravel()[by_class], return_index=True)
    d_embed[present] = np.add.reduceat(_flat(dx)[by_class], begins, axis=0)
    found = (
        d_embed, dx.sum(axis=0), _flat(x[:, HISTORY:]).T @ _flat(dq), _flat(x).T @ _flat(dk), _flat(x).T @ _flat(dv),
        sorted_state.T @ outer, outer.sum(axis=0),
        np.array([sorted_state[part].T @ inner[part] for _, part in parts]), np.array([inner[part].sum(axis=0) for _, part in parts]),
    )
    return np.concatenate([p.ravel() for p in found])


def improve(flat: np.ndarray, inputs: np.ndarray, targets: np.ndarray, rate: float = 0.01, batch: int = 64) -> np.ndarray:
    """One pass of gradient steps (Adam) over windows."""
    flat = flat.copy()
    m, v = np.zeros_like(flat), np.zeros_like(flat)
    for step, a in enumerate(range(0, len(inputs), batch), start=1):
        g = gradient(unpack(flat), inputs[a : a + batch], targets[a : a + batch])
        m += 0.1 * (g - m)
        v += 0.01 * (g * g - v)
        flat -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return flat


def log_probabilities(weights: list[np.ndarray], vocabulary: Vocabulary, ids: np.ndarray, first: np.ndarray, batch: int = 512) -> np.ndarray:
    """The natural logarithm of each id's probability, given the ids before it in its text."""
    inputs, targets, places = cut_windows(vocabulary.classes[ids], first)
    result = vocabulary.inside[ids]
    for a in range(0, len(inputs), batch):
        chosen = target_scores(weights, inputs[a : a + batch], targets[a : a + batch])
        at = places[a : a + batch]
        result[at[at >= 0]] += chosen[at >= 0]
    return result
