params AS (
  -- Ellipsoid (a, f), central meridian, false northing per system; 2154 is the Lambert cone.
  SELECT * FROM (VALUES
    (2154, 6378137.0, 1 / 298.257222101, 3.0, 0.0),
    (2970, 6378388.0, 1 / 297.0, -63.0, 0.0),
    (2973, 6378388.0, 1 / 297.0, -63.0, 0.0),
    (2972, 6378137.0, 1 / 298.257222101, -51.0, 0.0),
    (2975, 6378137.0, 1 / 298.257222101, 57.0, 10000000.0),
    (4471, 6378137.0, 1 / 298.257222101, 45.0, 10000000.0)
  ) t(srid, a, f, lon0, y0)
), e AS (
  SELECT p.*, q.a, q.f, q.lon0, q.y0, sqrt(q.f * (2 - q.f)) AS ecc, q.f / (2 - q.f) AS n3,
         radians(p.lat) AS phi, radians(p.lon - q.lon0) AS lam
  FROM to_project p JOIN params q USING (srid)
), lcc AS (
  SELECT *,
    cos(radians(44.0)) / sqrt(1 - ecc * ecc * sin(radians(44.0)) ^ 2) AS m1,
    cos(radians(49.0)) / sqrt(1 - ecc * ecc * sin(radians(49.0)) ^ 2) AS m2,
    tan(pi() / 4 - radians(44.0) / 2) / ((1 - ecc * sin(radians(44.0))) / (1 + ecc * sin(radians(44.0)))) ^ (ecc / 2) AS t1,
    tan(pi() / 4 - radians(49.0) / 2) / ((1 - ecc * sin(radians(49.0))) / (1 + ecc * sin(radians(49.0)))) ^ (ecc / 2) AS t2,
    tan(pi() / 4 - radians(46.5) / 2) / ((1 - ecc * sin(radians(46.5))) / (1 + ecc * sin(radians(46.5)))) ^ (ecc / 2) AS t0,
    tan(pi() / 4 - phi / 2) / ((1 - ecc * sin(phi)) / (1 + ecc * sin(phi))) ^ (ecc / 2) AS t
  FROM e WHERE srid = 2154
), lcc2 AS (
  SELECT *, (ln(m1) - ln(m2)) / (ln(t1) - ln(t2)) AS n FROM lcc
), lcc3 AS (
  SELECT *, m1 / (n * t1 ^ n) AS big_f FROM lcc2
), lcc_xy AS (
  SELECT pk,
         700000 + a * big_f * t ^ n * sin(n * lam) AS x,
         6600000 + a * big_f * t0 ^ n - a * big_f * t ^ n * cos(n * lam) AS y
  FROM lcc3
), tm AS (
  SELECT *,
    a / (1 + n3) * (1 + n3 ^ 2 / 4 + n3 ^ 4 / 64 + n3 ^ 6 / 256) AS big_a,
    [n3 / 2 - 2 * n3 ^ 2 / 3 + 5 * n3 ^ 3 / 16 + 41 * n3 ^ 4 / 180 - 127 * n3 ^ 5 / 288 + 7891 * n3 ^ 6 / 37800,
     13 * n3 ^ 2 / 48 - 3 * n3 ^ 3 / 5 + 557 * n3 ^ 4 / 1440 + 281 * n3 ^ 5 / 630 - 1983433 * n3 ^ 6 / 1935360,
     61 * n3 ^ 3 / 240 - 103 * n3 ^ 4 / 140 + 15061 * n3 ^ 5 / 26880 + 167603 * n3 ^ 6 / 181440,
     49561 * n3 ^ 4 / 161280 - 179 * n3 ^ 5 / 168 + 6601661 * n3 ^ 6 / 7257600,
     34729 * n3 ^ 5 / 80640 - 3418889 * n3 ^ 6 / 1995840,
     212378941 * n3 ^ 6 / 319334400] AS alpha,
    sinh(atanh(sin(phi)) - ecc * atanh(ecc * sin(phi))) AS tc
  FROM e WHERE srid <> 2154
), tm2 AS (
  SELECT *, atan2(tc, cos(lam)) AS xi0, atanh(sin(lam) / sqrt(1 + tc * tc)) AS eta0 FROM tm
), tm_xy AS (
  SELECT pk,
    500000 + 0.9996 * big_a * (eta0 + list_sum(list_transform(range(1, 7),
        lambda j: alpha[j] * cos(2 * j * xi0) * sinh(2 * j * eta0)))) AS x,
    y0 + 0.9996 * big_a * (xi0 + list_sum(list_transform(range(1, 7),
        lambda j: alpha[j] * sin(2 * j * xi0) * cosh(2 * j * eta0)))) AS y
  FROM tm2
), projected AS (
  SELECT pk, x, y FROM lcc_xy UNION ALL SELECT pk, x, y FROM tm_xy
)
