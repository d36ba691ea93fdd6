-- Lap-timing event name per race: alias list first, else strip ' Grand Prix'.
SELECT series, year, round, gp_name,
  coalesce(map_extract_value(MAP {
    'Australian Grand Prix': 'Australia', 'Chinese Grand Prix': 'China',
    'Japanese Grand Prix': 'Japan', 'Miami Grand Prix': 'Miami',
    'Canadian Grand Prix': 'Canada', 'Monaco Grand Prix': 'Monaco',
    'Barcelona Grand Prix': 'Spain', 'Austrian Grand Prix': 'Austria',
    'British Grand Prix': 'Great Britain', 'Belgian Grand Prix': 'Belgium',
    'Hungarian Grand Prix': 'Hungary', 'Dutch Grand Prix': 'Netherlands',
    'Italian Grand Prix': 'Monza', 'Spanish Grand Prix': 'Spain',
    'Azerbaijan Grand Prix': 'Azerbaijan', 'Singapore Grand Prix': 'Singapore',
    'United States Grand Prix': 'United States', 'Mexico City Grand Prix': 'Mexico',
    'São Paulo Grand Prix': 'São Paulo', 'Brazilian Grand Prix': 'São Paulo',
    'Las Vegas Grand Prix': 'Las Vegas', 'Qatar Grand Prix': 'Qatar',
    'Abu Dhabi Grand Prix': 'Abu Dhabi', 'Bahrain Grand Prix': 'Bahrain',
    'Saudi Arabian Grand Prix': 'Saudi Arabia', 'Emilia Romagna Grand Prix': 'Emilia Romagna',
    'Emilia-Romagna Grand Prix': 'Emilia Romagna'}, gp_name),
    replace(gp_name, ' Grand Prix', '')) AS event_name
FROM race_calendar
