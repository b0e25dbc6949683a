[@number(plain) FOR plain IN [regexp_replace($cell, '[$,_]', '', 'g')]][1]
