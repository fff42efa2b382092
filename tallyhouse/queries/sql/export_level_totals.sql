SELECT row_no, llm, size, family, closed_open,
       if(isnan(a1_total), NULL, a1_total) AS a1_total,
       if(isnan(a2_total), NULL, a2_total) AS a2_total,
       if(isnan(b1_total), NULL, b1_total) AS b1_total,
       if(isnan(b2_total), NULL, b2_total) AS b2_total,
       if(isnan(c1_total), NULL, c1_total) AS c1_total,
       if(isnan(c2_total), NULL, c2_total) AS c2_total
FROM leaderboard
