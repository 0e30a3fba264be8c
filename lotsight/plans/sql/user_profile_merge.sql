-- Every account row with its behaviour measures, keeping accounts without measures.
SELECT u.*, i.age, i.avgdailyvisit, i.avgdailyvisittime, i.ratioofvisitwith3page, i.avgdailyvisitsatworktime,
       i.avgdailyvisitsatofftime, i.avgdailymoney, i.avgweekvisitsatofftime, i.maxdailymoney, i.avgbetmultiple,
       i.maxbetmultiple, i.avgweekbuycount
FROM user_info u LEFT JOIN user_index i USING (account)
