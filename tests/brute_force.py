"""Brute-force reference implementations of algorithms not expressible in SQL. They share no code with the library."""

import itertools
import math
from collections import Counter, defaultdict

from tests.comparing import run_reference_sql


def km(a, b) -> float:
    """Return the great-circle distance in kilometres between two (latitude, longitude) pairs."""
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(haversine)))


def tracks(points) -> dict[tuple, list[tuple]]:
    """Group valid feed rows by (user, trajectory) into sorted, deduplicated (time, latitude, longitude) fixes."""
    fixes_by_track = defaultdict(set)
    for user, trajectory, time, latitude, longitude, *_ in points:
        if (
            user
            and None not in (time, latitude, longitude)
            and abs(latitude) <= 90
            and abs(longitude) <= 180
        ):
            fixes_by_track[user, trajectory].add((time, latitude, longitude))
    return {key: sorted(fixes) for key, fixes in fixes_by_track.items()}


def apply_per_track(algorithm, points) -> list[tuple]:
    return [
        (*key, *row)
        for key, fixes in tracks(points).items()
        for row in algorithm(fixes)
    ]


def kalman(fixes):
    (previous_time, *estimate), variance = fixes[0], 25.0
    yield 1, previous_time, *estimate
    for fix_number, (time, *position) in enumerate(fixes[1:], start=2):
        predicted_variance = variance + 9 * (time - previous_time).total_seconds()
        gain = predicted_variance / (predicted_variance + 25)
        estimate = [
            prior + gain * (measured - prior)
            for prior, measured in zip(estimate, position)
        ]
        previous_time = time
        variance = (1 - gain) * predicted_variance
        yield fix_number, time, *estimate


def stays(fixes):
    anchor = 0
    while anchor < len(fixes):
        nearby_fixes = list(
            itertools.takewhile(
                lambda fix: km(fixes[anchor][1:], fix[1:]) <= 0.2, fixes[anchor:]
            )
        )
        times, latitudes, longitudes = zip(*nearby_fixes)
        if (times[-1] - times[0]).total_seconds() >= 1200:
            yield times[0], times[-1], len(nearby_fixes), sum(latitudes) / len(
                nearby_fixes
            ), sum(longitudes) / len(nearby_fixes)
            anchor += len(nearby_fixes)
        else:
            anchor += 1


def douglas_peucker(fixes):
    longitude_scale = math.cos(math.radians(fixes[0][1]))
    projected = [
        (111195 * longitude * longitude_scale, 111195 * latitude)
        for _, latitude, longitude in fixes
    ]

    def distance_to_segment_m(index, start, end):
        (x, y), (x1, y1), (x2, y2) = projected[index], projected[start], projected[end]
        squared_length = (x2 - x1) ** 2 + (y2 - y1) ** 2
        fraction = (
            min(
                1,
                max(0, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / squared_length),
            )
            if squared_length
            else 0
        )
        return math.hypot(x - x1 - fraction * (x2 - x1), y - y1 - fraction * (y2 - y1))

    retained_indices = {0, len(fixes) - 1}
    segments = [(0, len(fixes) - 1)]
    while segments:
        start, end = segments.pop()
        distances = {
            index: distance_to_segment_m(index, start, end)
            for index in range(start + 1, end)
        }
        max_distance = max(distances.values(), default=0)
        if max_distance > 25:
            pivot = min(
                index
                for index, distance in distances.items()
                if distance >= max_distance - 1e-6
            )
            retained_indices.add(pivot)
            segments += [(start, pivot), (pivot, end)]
    return [(index + 1, *fixes[index]) for index in retained_indices]


def frechet_distance(a, b) -> float:
    dp = defaultdict(lambda: math.inf, {(-1, -1): 0.0})
    for i, j in itertools.product(range(len(a)), range(len(b))):
        dp[i, j] = max(
            km(a[i], b[j]), min(dp[i - 1, j], dp[i, j - 1], dp[i - 1, j - 1])
        )
    return dp[len(a) - 1, len(b) - 1]


def route_deviations(data_dir):
    routes = defaultdict(list)
    trip_groups = defaultdict(list)
    for row in run_reference_sql("labelled_points", data_dir).rows:
        routes[row.label_id].append(
            (
                row.recorded_at,
                row.trajectory_id,
                row.latitude,
                row.longitude,
                row.start_time,
            )
        )
    for user, mode, label_id, *_ in run_reference_sql("trip_totals", data_dir).rows:
        route = [fix[2:4] for fix in sorted(routes[label_id])]
        endpoint_cells = (
            math.floor(128 * degrees) for degrees in (*route[0], *route[-1])
        )
        trip_groups[user, mode, *endpoint_cells].append(
            (routes[label_id][0][4], label_id, route)
        )
    for (user, mode, *_), trips in trip_groups.items():
        for (_, previous_id, previous_route), (
            _,
            label_id,
            route,
        ) in itertools.pairwise(sorted(trips)):
            yield label_id, user, mode, previous_id, frechet_distance(
                route, previous_route
            )


def is_inside(position, ring) -> bool:
    y, x = position
    edges = (sorted(edge) for edge in zip(ring, [*ring[1:], ring[0]]))
    return (
        sum(
            y1 <= y < y2 and x1 + (y - y1) * (x2 - x1) / (y2 - y1) > x
            for (y1, x1), (y2, x2) in edges
        )
        % 2
        == 1
    )


def components(edges) -> set[frozenset]:
    groups = []
    for edge in edges:
        overlapping = [group for group in groups if not group.isdisjoint(edge)]
        groups = [group for group in groups if group.isdisjoint(edge)] + [
            frozenset(edge).union(*overlapping)
        ]
    return {group for group in groups if len(group) > 1}


def interest_scores(edges, iterations=20) -> dict:
    """Return the HITS authority score of each place, given a set of (user, place) edges."""
    user_scores = {user: 1.0 for user, _ in edges}
    for _ in range(iterations):
        raw_scores = {
            place: sum(user_scores[user] for user, other in edges if other == place)
            for _, place in edges
        }
        place_scores = {
            place: score / sum(raw_scores.values())
            for place, score in raw_scores.items()
        }
        user_scores = {
            user: sum(place_scores[place] for other, place in edges if other == user)
            for user in user_scores
        }
    return place_scores


def shortest_paths(edges, sources) -> dict:
    """Return the minimum (cost, hops) to each reachable node, given (source, target, cost) edges."""
    best = dict.fromkeys(sources, (0, 0))
    improved = True
    while improved:
        improved = False
        for source, target, cost in edges:
            if source in best and (
                best[source][0] + cost,
                best[source][1] + 1,
            ) < best.get(target, (math.inf,)):
                best[target], improved = (
                    best[source][0] + cost,
                    best[source][1] + 1,
                ), True
    return best


def modularity(edges, region_by_node: dict) -> float:
    total_weight = sum(weight for *_, weight in edges)
    internal_weight = 0
    region_degrees = Counter()
    for a, b, weight in edges:
        internal_weight += weight * (region_by_node[a] == region_by_node[b])
        region_degrees[region_by_node[a]] += weight
        region_degrees[region_by_node[b]] += weight
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in region_degrees.values()
    )


def greedy_modularity(edges) -> float:
    """Return the modularity reached on (a, b, weight) edges by greedily merging the highest-gain pair of regions."""
    region_by_node = {node: node for edge in edges for node in edge[:2]}
    while True:
        pairs = {(region_by_node[a], region_by_node[b]) for a, b, _ in edges}
        candidates = (
            {
                node: target if region == source else region
                for node, region in region_by_node.items()
            }
            for source, target in pairs
        )
        best = max(candidates, key=lambda candidate: modularity(edges, candidate))
        if modularity(edges, best) <= modularity(edges, region_by_node):
            return modularity(edges, region_by_node)
        region_by_node = best


def cluster_cost(vectors, clusters) -> float:
    members = defaultdict(list)
    for vector, cluster in zip(vectors, clusters):
        members[cluster].append(vector)
    axes = (axis for group in members.values() for axis in zip(*group))
    return sum((value - sum(axis) / len(axis)) ** 2 for axis in axes for value in axis)


def min_cluster_cost(vectors, max_clusters: int) -> float:
    assignments = [(0,)]
    for _ in vectors[1:]:
        assignments = [
            (*prefix, cluster)
            for prefix in assignments
            for cluster in range(min(max(prefix) + 2, max_clusters))
        ]
    return min(cluster_cost(vectors, clusters) for clusters in assignments)
