SELECT strftime(moment, '%Y%m%d')::BIGINT AS date_key, moment::DATE AS date_day,
       if(month(moment) >= 6, year(moment) || '/' || (year(moment) + 1),
                              (year(moment) - 1) || '/' || year(moment)) AS transfer_season
FROM generate_series(TIMESTAMP '1990-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) days(moment)
