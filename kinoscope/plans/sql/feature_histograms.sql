-- uses: catalog
, complete AS (SELECT mal_id, score, members, favorites, episodes, Engagement_Ratio, Completion_Ratio, Drop_Rate FROM default_view WHERE score IS NOT NULL AND members IS NOT NULL AND favorites IS NOT NULL AND episodes IS NOT NULL AND Engagement_Ratio IS NOT NULL AND Completion_Ratio IS NOT NULL AND Drop_Rate IS NOT NULL)
, scale_stats AS (SELECT min(score) AS lo_score, max(score) AS hi_score, avg(score) AS mean_score, stddev_samp(score) AS sd_score, min(members) AS lo_members, max(members) AS hi_members, avg(members) AS mean_members, stddev_samp(members) AS sd_members, min(favorites) AS lo_favorites, max(favorites) AS hi_favorites, avg(favorites) AS mean_favorites, stddev_samp(favorites) AS sd_favorites, min(episodes) AS lo_episodes, max(episodes) AS hi_episodes, avg(episodes) AS mean_episodes, stddev_samp(episodes) AS sd_episodes, min(Engagement_Ratio) AS lo_Engagement_Ratio, max(Engagement_Ratio) AS hi_Engagement_Ratio, avg(Engagement_Ratio) AS mean_Engagement_Ratio, stddev_samp(Engagement_Ratio) AS sd_Engagement_Ratio, min(Completion_Ratio) AS lo_Completion_Ratio, max(Completion_Ratio) AS hi_Completion_Ratio, avg(Completion_Ratio) AS mean_Completion_Ratio, stddev_samp(Completion_Ratio) AS sd_Completion_Ratio, min(Drop_Rate) AS lo_Drop_Rate, max(Drop_Rate) AS hi_Drop_Rate, avg(Drop_Rate) AS mean_Drop_Rate, stddev_samp(Drop_Rate) AS sd_Drop_Rate FROM complete)
, scaled AS (SELECT mal_id, score, members, favorites, episodes, Engagement_Ratio, Completion_Ratio, Drop_Rate, CASE WHEN hi_score <> lo_score THEN (score - lo_score) / (hi_score - lo_score) ELSE 0.0 END AS score_minmax, CASE WHEN hi_members <> lo_members THEN (members - lo_members) / (hi_members - lo_members) ELSE 0.0 END AS members_minmax, CASE WHEN hi_favorites <> lo_favorites THEN (favorites - lo_favorites) / (hi_favorites - lo_favorites) ELSE 0.0 END AS favorites_minmax, CASE WHEN hi_episodes <> lo_episodes THEN (episodes - lo_episodes) / (hi_episodes - lo_episodes) ELSE 0.0 END AS episodes_minmax, CASE WHEN hi_Engagement_Ratio <> lo_Engagement_Ratio THEN (Engagement_Ratio - lo_Engagement_Ratio) / (hi_Engagement_Ratio - lo_Engagement_Ratio) ELSE 0.0 END AS Engagement_Ratio_minmax, CASE WHEN hi_Completion_Ratio <> lo_Completion_Ratio THEN (Completion_Ratio - lo_Completion_Ratio) / (hi_Completion_Ratio - lo_Completion_Ratio) ELSE 0.0 END AS Completion_Ratio_minmax, CASE WHEN hi_Drop_Rate <> lo_Drop_Rate THEN (Drop_Rate - lo_Drop_Rate) / (hi_Drop_Rate - lo_Drop_Rate) ELSE 0.0 END AS Drop_Rate_minmax, CASE WHEN sd_score IS NOT NULL AND sd_score <> 0 AND NOT isnan(sd_score) THEN (score - mean_score) / sd_score ELSE 0.0 END AS score_zscore, CASE WHEN sd_members IS NOT NULL AND sd_members <> 0 AND NOT isnan(sd_members) THEN (members - mean_members) / sd_members ELSE 0.0 END AS members_zscore, CASE WHEN sd_favorites IS NOT NULL AND sd_favorites <> 0 AND NOT isnan(sd_favorites) THEN (favorites - mean_favorites) / sd_favorites ELSE 0.0 END AS favorites_zscore, CASE WHEN sd_episodes IS NOT NULL AND sd_episodes <> 0 AND NOT isnan(sd_episodes) THEN (episodes - mean_episodes) / sd_episodes ELSE 0.0 END AS episodes_zscore, CASE WHEN sd_Engagement_Ratio IS NOT NULL AND sd_Engagement_Ratio <> 0 AND NOT isnan(sd_Engagement_Ratio) THEN (Engagement_Ratio - mean_Engagement_Ratio) / sd_Engagement_Ratio ELSE 0.0 END AS Engagement_Ratio_zscore, CASE WHEN sd_Completion_Ratio IS NOT NULL AND sd_Completion_Ratio <> 0 AND NOT isnan(sd_Completion_Ratio) THEN (Completion_Ratio - mean_Completion_Ratio) / sd_Completion_Ratio ELSE 0.0 END AS Completion_Ratio_zscore, CASE WHEN sd_Drop_Rate IS NOT NULL AND sd_Drop_Rate <> 0 AND NOT isnan(sd_Drop_Rate) THEN (Drop_Rate - mean_Drop_Rate) / sd_Drop_Rate ELSE 0.0 END AS Drop_Rate_zscore FROM complete, scale_stats)

, vals AS (SELECT 'Original' AS series, score AS x FROM scaled UNION ALL SELECT 'Min-Max', score_minmax FROM scaled UNION ALL SELECT 'Z-Score', score_zscore FROM scaled)
, ranges AS (SELECT series, min(x) AS lo, max(x) AS hi FROM vals WHERE x IS NOT NULL GROUP BY series)
, edges AS (SELECT series, lo, hi, (hi - lo) / 40.0 AS w, CASE WHEN hi > lo THEN 40 ELSE 1 END AS nbins FROM ranges)
, guessed AS (
  SELECT v.series, v.x, e.lo, e.w, e.nbins,
    CASE WHEN e.nbins = 1 THEN 1 ELSE least(greatest(CAST(floor((v.x - e.lo) / e.w) AS BIGINT) + 1, 1), e.nbins) END AS b
  FROM vals v JOIN edges e USING (series) WHERE v.x IS NOT NULL
)
, binned AS (
  SELECT series, CASE WHEN b > 1 AND x < lo + (b - 1) * w THEN b - 1
                      WHEN b < nbins AND x >= lo + b * w THEN b + 1 ELSE b END AS bin
  FROM guessed
)
, counts AS (SELECT series, bin, count(*) AS n FROM binned GROUP BY series, bin)
, skeleton AS (
  SELECT e.series, CAST(g.bin AS BIGINT) AS bin,
    CASE WHEN e.nbins = 1 THEN e.lo ELSE e.lo + (g.bin - 1) * e.w END AS lower,
    CASE WHEN e.nbins = 1 THEN e.hi ELSE e.lo + g.bin * e.w END AS upper
  FROM edges e, LATERAL (SELECT unnest(range(1, e.nbins + 1)) AS bin) g
)
SELECT s.series AS version, s.bin, s.lower, s.upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM skeleton s LEFT JOIN counts c ON c.series = s.series AND c.bin = s.bin
