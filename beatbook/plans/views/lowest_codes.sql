SELECT feature, term, min(code) AS code FROM code_book GROUP BY ALL
