"""Pure Python reference implementations of the iterative reports, for small inputs."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pyarrow.parquet as pq

Point = tuple[float, float]


def silver_rows(snapshot_dir: str) -> list[dict]:
    return pq.read_table(f"{snapshot_dir}/silver_trips.parquet").to_pylist()


def get_trip_point(trip: dict, endpoint: str) -> Point | None:
    """Return the trip's pickup or dropoff coordinates, or None if they are missing or invalid."""
    lon = trip[f"{endpoint}_longitude"]
    lat = trip[f"{endpoint}_latitude"]
    is_valid = (
        lon is not None
        and lat is not None
        and abs(lon) <= 180
        and abs(lat) <= 90
        and (lon, lat) != (0, 0)
    )
    return (lon, lat) if is_valid else None


def get_pickup_points(trips: list[dict]) -> list[Point]:
    return [pickup for trip in trips if (pickup := get_trip_point(trip, "pickup"))]


def cell(point: Point, cells_per_degree: int = 100) -> tuple[int, int]:
    return math.floor(point[0] * cells_per_degree), math.floor(
        point[1] * cells_per_degree
    )


def page_rank(edges: list[tuple], iterations: int) -> dict:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def hotspots(points: list[Point], num_clusters: int, iterations: int) -> list[tuple]:
    cells = defaultdict(list)
    for point in points:
        cells[cell(point)].append(point)
    centroids = [
        _centroid(cells[key])
        for key in sorted(cells, key=lambda key: (-len(cells[key]), key))[:num_clusters]
    ]
    for _ in range(iterations):
        clusters = [[] for _ in centroids]
        for x, y in points:
            squared_distances = [
                (x - cx) * (x - cx) + (y - cy) * (y - cy) for cx, cy in centroids
            ]
            clusters[squared_distances.index(min(squared_distances))].append((x, y))
        centroids = [
            _centroid(cluster) if cluster else centroid
            for centroid, cluster in zip(centroids, clusters, strict=True)
        ]
    return [
        (index + 1, *centroid, len(clusters[index]))
        for index, centroid in enumerate(centroids)
    ]


def busy_regions(points: list[Point]) -> list[tuple]:
    block_counts = Counter(cell(point, 1000) for point in points)
    unvisited = {
        block
        for block, count in block_counts.items()
        if count * len(block_counts) > len(points)
    }
    rows = []
    while unvisited:
        region = [unvisited.pop()]
        for x, y in region:
            neighbors = {
                (x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
            } & unvisited
            unvisited -= neighbors
            region.extend(neighbors)
        total = sum(block_counts[block] for block in region)
        rows += [
            (*block, block_counts[block], *min(region), len(region), total)
            for block in region
        ]
    return rows


def _centroid(points: list[Point]) -> Point:
    return fmean(x for x, _ in points), fmean(y for _, y in points)
