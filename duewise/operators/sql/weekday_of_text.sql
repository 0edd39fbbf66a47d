nullif(regexp_extract(t, '\bon (monday|tuesday|wednesday|thursday|friday|saturday|sunday)\b', 1), '')
