-- Shared common-table expressions: the cleaned title table, the enriched catalog
-- and the default view, stated in DuckDB SQL over the raw tables `details` and `stats`.
WITH
missing_tokens(t) AS (
  VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
         ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'),
         ('n/a'), ('nan'), ('null')
),
details_tokens AS (
  SELECT
    mal_id,
    CASE WHEN title IN (SELECT t FROM missing_tokens) THEN NULL ELSE title END AS title,
    CASE WHEN type IN (SELECT t FROM missing_tokens) THEN NULL ELSE type END AS type,
    CASE WHEN source IN (SELECT t FROM missing_tokens) THEN NULL ELSE source END AS source,
    CASE WHEN start_date IN (SELECT t FROM missing_tokens) THEN NULL ELSE start_date END AS start_date,
    CASE WHEN year IN (SELECT t FROM missing_tokens) THEN NULL ELSE year END AS year_text,
    CASE WHEN isfinite(score) THEN score END AS score,
    CASE WHEN isfinite(scored_by) THEN scored_by END AS scored_by,
    CASE WHEN isfinite(rank) THEN rank END AS rank,
    CASE WHEN isfinite(popularity) THEN popularity END AS popularity,
    CASE WHEN isfinite(members) THEN members END AS members,
    CASE WHEN isfinite(favorites) THEN favorites END AS favorites,
    CASE WHEN episodes IN (SELECT t FROM missing_tokens) THEN NULL ELSE episodes END AS episodes_text,
    CASE WHEN genres IN (SELECT t FROM missing_tokens) THEN NULL ELSE genres END AS genres,
    CASE WHEN studios IN (SELECT t FROM missing_tokens) THEN NULL ELSE studios END AS studios,
    CASE WHEN themes IN (SELECT t FROM missing_tokens) THEN NULL ELSE themes END AS themes,
    CASE WHEN synopsis IN (SELECT t FROM missing_tokens) THEN NULL ELSE synopsis END AS synopsis
  FROM details
),
details_trimmed AS (
  SELECT *,
    regexp_replace(year_text, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS year_t,
    regexp_replace(episodes_text, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS episodes_t,
    regexp_replace(start_date, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS start_t,
    regexp_replace(genres, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS genres_t,
    regexp_replace(studios, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS studios_t,
    regexp_replace(themes, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS themes_t
  FROM details_tokens
),
details_numeric AS (
  SELECT *,
    CASE WHEN regexp_full_match(year_t, $$[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$$)
              AND isfinite(TRY_CAST(year_t AS DOUBLE)) THEN TRY_CAST(year_t AS DOUBLE) END AS year,
    CASE WHEN regexp_full_match(episodes_t, $$[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$$)
              AND isfinite(TRY_CAST(episodes_t AS DOUBLE)) THEN TRY_CAST(episodes_t AS DOUBLE) END AS episodes,
    regexp_extract(start_t, $$^([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2}))?)?(?:[T ][0-9]{2}(?::[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$$, ['y', 'm', 'd']) AS ymd,
    regexp_full_match(start_t, $$([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2}))?)?(?:[T ][0-9]{2}(?::[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$$) AS date_form
  FROM details_trimmed
),
details_dates AS (
  SELECT *,
    CASE WHEN date_form AND TRY_CAST(ymd.y || '-' || coalesce(nullif(ymd.m, ''), '01') || '-' || coalesce(nullif(ymd.d, ''), '01') AS DATE) IS NOT NULL
      THEN TRY_CAST(ymd.y AS DOUBLE) END AS start_year
  FROM details_numeric
),
details_lists AS (
  SELECT *,
    CASE WHEN genres_t IS NULL OR genres_t = '' THEN []::VARCHAR[]
         WHEN regexp_full_match(genres_t, $$\[[ \t\n\x0B\f\r]*(?:(?:'[^'\\\r\n]*'|"[^"\\\r\n]*"|[+-]?(?:0|[1-9][0-9]*))(?:[ \t\n\x0B\f\r]*,[ \t\n\x0B\f\r]*(?:'[^'\\\r\n]*'|"[^"\\\r\n]*"|[+-]?(?:0|[1-9][0-9]*)))*[ \t\n\x0B\f\r]*,?)?[ \t\n\x0B\f\r]*\]$$)
           THEN list_transform(regexp_extract_all(genres_t, $$'[^'\\\r\n]*'|"[^"\\\r\n]*"|[+-]?(?:0|[1-9][0-9]*)$$),
                  lambda x: CASE WHEN left(x, 1) IN ('''', '"') THEN substr(x, 2, length(x) - 2)
                            WHEN ltrim(x, '+') = '-0' THEN '0' ELSE ltrim(x, '+') END)
         ELSE string_split(genres_t, ',') END AS genres_raw,
    CASE WHEN studios_t IS NULL OR studios_t = '' THEN []::VARCHAR[]
         WHEN regexp_full_match(studios_t, $$\[[ \t\n\x0B\f\r]*(?:(?:'[^'\\\r\n]*'|"[^"\\\r\n]*"|[+-]?(?:0|[1-9][0-9]*))(?:[ \t\n\x0B\f\r]*,[ \t\n\x0B\f\r]*(?:'[^'\\\r\n]*'|"[^"\\\r\n]*"|[+-]?(?:0|[1-9][0-9]*)))*[ \t\n\x0B\f\r]*,?)?[ \t\n\x0B\f\r]*\]$$)
           THEN list_transform(regexp_extract_all(studios_t, $$'[^'\\\r\n]*'|"[^"\\\r\n]*"|[+-]?(?:0|[1-9][0-9]*)$$),
                  lambda x: CASE WHEN left(x, 1) IN ('''', '"') THEN substr(x, 2, length(x) - 2)
                            WHEN ltrim(x, '+') = '-0' THEN '0' ELSE ltrim(x, '+') END)
         ELSE string_split(studios_t, ',') END AS studios_raw,
    CASE WHEN themes_t IS NULL OR themes_t = '' THEN []::VARCHAR[]
         WHEN regexp_full_match(themes_t, $$\[[ \t\n\x0B\f\r]*(?:(?:'[^'\\\r\n]*'|"[^"\\\r\n]*"|[+-]?(?:0|[1-9][0-9]*))(?:[ \t\n\x0B\f\r]*,[ \t\n\x0B\f\r]*(?:'[^'\\\r\n]*'|"[^"\\\r\n]*"|[+-]?(?:0|[1-9][0-9]*)))*[ \t\n\x0B\f\r]*,?)?[ \t\n\x0B\f\r]*\]$$)
           THEN list_transform(regexp_extract_all(themes_t, $$'[^'\\\r\n]*'|"[^"\\\r\n]*"|[+-]?(?:0|[1-9][0-9]*)$$),
                  lambda x: CASE WHEN left(x, 1) IN ('''', '"') THEN substr(x, 2, length(x) - 2)
                            WHEN ltrim(x, '+') = '-0' THEN '0' ELSE ltrim(x, '+') END)
         ELSE string_split(themes_t, ',') END AS themes_raw
  FROM details_dates
),
details_features AS (
  SELECT
    mal_id, title, type, source, start_date, year, score, scored_by, rank, popularity, members, favorites,
    episodes, genres, studios, themes, synopsis,
    coalesce(year, start_year) AS year_clean,
    list_filter(list_transform(genres_raw, lambda x: regexp_replace(x, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')), lambda x: x <> '') AS genres_list,
    list_filter(list_transform(studios_raw, lambda x: regexp_replace(x, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')), lambda x: x <> '') AS studios_list,
    list_filter(list_transform(themes_raw, lambda x: regexp_replace(x, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')), lambda x: x <> '') AS themes_list
  FROM details_lists
),
stats_clean AS (
  SELECT
    mal_id,
    CASE WHEN isfinite(watching) THEN watching END AS watching,
    CASE WHEN isfinite(completed) THEN completed END AS completed,
    CASE WHEN isfinite(on_hold) THEN on_hold END AS on_hold,
    CASE WHEN isfinite(dropped) THEN dropped END AS dropped,
    CASE WHEN isfinite(plan_to_watch) THEN plan_to_watch END AS plan_to_watch,
    CASE WHEN isfinite(total) THEN total END AS total
  FROM stats
),
details_base AS (
  SELECT f.*,
    CASE WHEN 2026 - f.year_clean > 0 THEN 2026 - f.year_clean END AS age,
    CASE f.type WHEN 'TV' THEN 24.0 WHEN 'Movie' THEN 90.0 WHEN 'OVA' THEN 25.0 WHEN 'ONA' THEN 25.0
      WHEN 'Special' THEN 20.0 WHEN 'Music' THEN 4.0 WHEN 'TV Short' THEN 5.0 WHEN 'CM' THEN 1.0
      WHEN 'PV' THEN 2.0 ELSE 24.0 END AS minutes
  FROM details_features f
),
details_hours AS (
  SELECT *,
    CAST(len(genres_list) AS BIGINT) AS genre_count,
    coalesce(studios_list[1], 'Unknown') AS primary_studio,
    CASE WHEN members <> 0 AND isfinite(favorites / members) THEN favorites / members END AS Engagement_Ratio,
    CASE WHEN members <> 0 AND isfinite(scored_by / members) THEN scored_by / members END AS Hype_vs_Action_Ratio,
    CASE WHEN year_clean IS NULL THEN 'Unknown' WHEN year_clean < 2000 THEN 'Classic (Pre-2000)'
      WHEN year_clean <= 2010 THEN 'Golden Age (2000-2010)' WHEN year_clean <= 2020 THEN 'Modern (2011-2020)'
      ELSE 'Current (2021+)' END AS Release_Era,
    age AS Anime_Age_Years,
    CASE WHEN age <> 0 AND isfinite(members / age) THEN members / age END AS Popularity_to_Age_Ratio,
    CASE WHEN source IS NULL THEN 'Unknown'
      WHEN contains(lower(source), 'manga') OR contains(lower(source), 'light novel') OR contains(lower(source), 'novel')
        OR contains(lower(source), 'book') OR contains(lower(source), 'web manga') OR contains(lower(source), '4-koma') THEN 'Printed Text'
      WHEN contains(lower(source), 'game') OR contains(lower(source), 'visual novel') OR contains(lower(source), 'card game') THEN 'Digital/Game'
      WHEN contains(lower(source), 'original') THEN 'Original'
      WHEN contains(lower(source), 'music') OR contains(lower(source), 'radio') OR contains(lower(source), 'picture book') THEN 'Other Media'
      ELSE 'Other' END AS Source_Material_Encoded,
    CAST(CASE WHEN len(list_filter(studios_list, lambda s: lower(s) IN ('madhouse', 'ufotable', 'kyoto animation', 'mappa',
      'bones', 'studio ghibli', 'wit studio', 'production i.g'))) > 0 THEN 1 ELSE 0 END AS BIGINT) AS Top_Tier_Studio_Flag,
    minutes AS Est_Duration_Min,
    CASE WHEN isfinite(episodes * minutes / 60.0) THEN episodes * minutes / 60.0 END AS Total_Watch_Time_Hours
  FROM details_base
),
details_derived AS (
  SELECT *,
    CASE WHEN Total_Watch_Time_Hours IS NULL OR Total_Watch_Time_Hours <= 0 THEN 'Unknown'
      WHEN Total_Watch_Time_Hours <= 2 THEN 'Quick Watch (< 2h)' WHEN Total_Watch_Time_Hours <= 5 THEN 'Weekend Watch (2-5h)'
      WHEN Total_Watch_Time_Hours <= 13 THEN 'Week Binge (5-13h)' WHEN Total_Watch_Time_Hours <= 50 THEN 'Standard Series (13-50h)'
      ELSE 'Long Commitment (50+ h)' END AS Binge_Category
  FROM details_hours
),
enriched AS (
  SELECT
    d.mal_id, d.title, d.type, d.source, d.start_date, d.year, d.score, d.scored_by, d.rank, d.popularity, d.members,
    d.favorites, d.episodes, d.genres, d.studios, d.themes, d.synopsis,
    s.watching, s.completed, s.on_hold, s.dropped, s.plan_to_watch, s.total,
    d.year_clean, d.genres_list, d.studios_list, d.themes_list, d.genre_count, d.primary_studio,
    d.Engagement_Ratio, d.Hype_vs_Action_Ratio,
    CASE WHEN s.total <> 0 AND isfinite(s.completed / s.total) THEN s.completed / s.total END AS Completion_Ratio,
    CASE WHEN s.total <> 0 AND isfinite(s.plan_to_watch / s.total) THEN s.plan_to_watch / s.total END AS Backlog_Ratio,
    CASE WHEN s.total <> 0 AND isfinite(s.dropped / s.total) THEN s.dropped / s.total END AS Drop_Rate,
    d.Release_Era, d.Anime_Age_Years, d.Popularity_to_Age_Ratio, d.Source_Material_Encoded, d.Top_Tier_Studio_Flag,
    d.Est_Duration_Min, d.Total_Watch_Time_Hours, d.Binge_Category
  FROM details_derived d LEFT JOIN stats_clean s USING (mal_id)
),
score_extremes AS (
  SELECT min(score) AS lo, max(score) AS hi, min(year_clean) AS ylo, max(year_clean) AS yhi FROM details_derived
),
score_extremes_exact AS (
  -- Exact decimal expansion of the binary values, so rounding sees 8.35 as 8.3499...
  SELECT CAST(printf('%.30f', lo) AS DECIMAL(38, 30)) AS lo_d, CAST(printf('%.30f', hi) AS DECIMAL(38, 30)) AS hi_d, ylo, yhi
  FROM score_extremes
),
bounds AS (
  SELECT
    coalesce(CAST(CASE WHEN lo_d * 10 - floor(lo_d * 10) = 0.5 AND CAST(floor(lo_d * 10) AS BIGINT) % 2 = 0
      THEN floor(lo_d * 10) / 10 ELSE round(lo_d, 1) END AS DOUBLE), 0.0) AS score_min,
    coalesce(CAST(CASE WHEN hi_d * 10 - floor(hi_d * 10) = 0.5 AND CAST(floor(hi_d * 10) AS BIGINT) % 2 = 0
      THEN floor(hi_d * 10) / 10 ELSE round(hi_d, 1) END AS DOUBLE), 10.0) AS score_max,
    coalesce(CAST(trunc(ylo) AS BIGINT), 1960) AS year_min,
    coalesce(CAST(trunc(yhi) AS BIGINT), 2026) AS year_max
  FROM score_extremes_exact
),
default_view AS (
  SELECT e.* FROM enriched e, bounds b
  WHERE e.score BETWEEN b.score_min AND b.score_max AND e.year_clean BETWEEN b.year_min AND b.year_max
)
