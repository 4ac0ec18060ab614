-- uses: catalog
SELECT mal_id, Engagement_Ratio, Hype_vs_Action_Ratio, Completion_Ratio, Backlog_Ratio, Drop_Rate FROM enriched
