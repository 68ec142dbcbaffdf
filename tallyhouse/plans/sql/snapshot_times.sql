SELECT unnest(['2017-07-01', '2018-01-01', '2018-04-01'])::TIMESTAMP AS valid_from
