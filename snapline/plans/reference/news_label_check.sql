-- Distinct articles whose label is missing or disagrees with the score bands.
WITH arts AS (
  SELECT * FROM news_articles WHERE url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY item_id) = 1
), labelled AS (
  SELECT url, overall_sentiment_score, overall_sentiment_label,
         CASE WHEN overall_sentiment_score <= -0.35 THEN 'Bearish' WHEN overall_sentiment_score <= -0.15 THEN 'Somewhat-Bearish'
              WHEN overall_sentiment_score < 0.15 THEN 'Neutral' WHEN overall_sentiment_score < 0.35 THEN 'Somewhat-Bullish'
              ELSE 'Bullish' END AS expected_label
  FROM arts WHERE overall_sentiment_score IS NOT NULL
)
SELECT * FROM labelled
WHERE overall_sentiment_label IS NULL
   OR replace(lower(trim(overall_sentiment_label)), '_', '-') <> replace(lower(expected_label), '_', '-')
