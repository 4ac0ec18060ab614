-- uses: catalog
SELECT mal_id, Est_Duration_Min, Total_Watch_Time_Hours, Binge_Category FROM details_derived
